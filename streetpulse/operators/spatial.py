"""Spatial operators on WKT geometry: parsing, measures, spatial joins, cutting.

Spatial joins share one plan: each shape's bounding box is exploded into grid
tiles, the two sides are equi-joined on the tile, and a pair is kept only in
the tile holding the lower-left corner of the boxes' overlap (so it is tested
once); then the exact predicate runs. No plan is a cartesian product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions import geometry as G
from streetpulse.functions.names import name_score
from streetpulse.operators.counts import spread
from streetpulse.operators.graph import connected_components

CELL = ["data_source", "data_source_index"]
SURVEY_COLUMNS = ["Lat", "Long", "Streetname", "Car", "Van", "Walk", "Bike", "Truck", "Bus"]
DEFAULT_TILE = 0.002
FOOT_OR_CYCLE_PATH = "wandel- of fietsweg, niet toegankelijk voor andere voertuigen"


# ---------------------------------------------------------------- parsing and measures

def decode_geometries(register: DataFrame) -> DataFrame:
    """Register geometry as typed shapes: kind, multi and parts of rings of vertices."""
    g = G.parse_wkt(F.col("geometry"))
    return register.select("WS_OIDN", g.kind.alias("kind"), g.multi.alias("multi"),
                           g.parts.alias("parts"))


def street_lengths(register: DataFrame) -> DataFrame:
    """Haversine (R = 6373 km) and planar length of each line or polygon exterior."""
    g = G.parse_wkt(F.col("geometry"))
    rows = register.select("WS_OIDN", g.alias("g")).where(
        F.col("g").isNull() | (F.col("g.kind") != "point"))
    return rows.select("WS_OIDN",
                       G.path_length(F.col("g.parts"), G.haversine).alias("length"),
                       G.path_length(F.col("g.parts"), G.planar).alias("planar_length"))


def shape_measures(register: DataFrame) -> DataFrame:
    """Polygon area (exterior minus holes) and centroid: area centroid for polygons,
    length-weighted edge midpoints for lines."""
    g = G.parse_wkt(F.col("geometry"))
    rows = register.select("WS_OIDN", g.alias("g"))
    kind, parts = F.col("g.kind"), F.col("g.parts")
    area = F.when(kind == "polygon", G.polygon_area(parts)).when(kind.isNotNull(), F.lit(0.0))
    pc, lc = G.polygon_centroid(parts), G.line_centroid(parts)
    first = F.element_at(G.vertices(parts), 1)
    cx = F.when(kind == "polygon", pc.x).when(kind == "line", lc.x).when(kind == "point", first.x)
    cy = F.when(kind == "polygon", pc.y).when(kind == "line", lc.y).when(kind == "point", first.y)
    return rows.select("WS_OIDN", area.alias("area"), cx.alias("centroid_x"), cy.alias("centroid_y"))


def bounding_box(points: DataFrame, x: str = "Long", y: str = "Lat") -> DataFrame:
    """One row: extent of the points and their number."""
    return points.agg(F.min(x).cast("double").alias("min_x"), F.min(y).cast("double").alias("min_y"),
                      F.max(x).cast("double").alias("max_x"), F.max(y).cast("double").alias("max_y"),
                      F.count(F.lit(1)).alias("n"))


def modal_split_priors(register: DataFrame) -> DataFrame:
    """Prior mode shares of each register street from shape, morphology and road class."""
    # Shares (car, bike, pedestrian, public transport, truck) per road rule, first match wins.
    path_only = (0.0, 0.6, 0.6, 0.0, 0.0)
    main_or_local = (0.88, 0.49, 0.48, 0.31, 0.34)
    district = (0.41, 0.51, 0.98, 0.0, 0.0)
    other = (0.609, 0.513, 0.383, 0.684, 0.311)
    is_line = G.wkt_kind(F.col("geometry")) == "line"
    rule1 = ~F.coalesce(is_line, F.lit(False)) | F.coalesce(F.col("morphology") == FOOT_OR_CYCLE_PATH, F.lit(False))
    rule2 = F.coalesce(F.col("category").isin("hoofdweg", "buurtweg"), F.lit(False))
    rule3 = F.coalesce(F.col("category") == "wijkweg", F.lit(False))

    def share(i):
        return (F.when(rule1, F.lit(path_only[i])).when(rule2, F.lit(main_or_local[i]))
                .when(rule3, F.lit(district[i])).otherwise(F.lit(other[i])))
    names = ["car", "bike", "pedestrian", "public_transport", "truck"]
    out = register.select("WS_OIDN", *[share(i).alias(n) for i, n in enumerate(names)])
    return out.select("*", (F.col("car") + F.col("public_transport") + F.col("truck")).alias("motorised"),
                      (F.col("bike") + F.col("pedestrian")).alias("non_motorised"))


# ---------------------------------------------------------------- cells

def distinct_cell_shapes(counts: DataFrame, region_wkt: str | None = None) -> DataFrame:
    """One shape per cell: the location of its earliest reading (ties: smallest text).

    With `region_wkt`, only cells whose shape intersects the region (touching counts).
    """
    # Every row carries its cell's outline. The earliest times are found without the outlines and sent to the rows, so
    # that only outlines of those times are compared; a missing time is the earliest.
    rows = counts.select(*CELL, "timestamp", "locationrange", F.struct(*CELL).alias("_cell"),
                         F.coalesce(F.unix_micros("timestamp"), F.lit(-2 ** 63)).alias("_t"))
    earliest = rows.groupBy("_cell").agg(F.min("_t").alias("_t"))
    # The few rows left are small, but reading and cutting their outlines is long work, so it is spread over all tasks.
    first = spread(rows.join(F.broadcast(earliest), ["_cell", "_t"], "left_semi"), *CELL).groupBy(*CELL).agg(
        F.min(F.struct("timestamp", "locationrange")).alias("_f"))
    shapes = first.select(*CELL, G.wkt_kind(F.col("_f.locationrange")).alias("kind"),
                          F.col("_f.locationrange").alias("shape"))
    if region_wkt is not None:
        rkind, rparts = G.parse_wkt_python(region_wkt)
        g = G.parse_wkt(F.col("shape"))
        hit = G.shapes_intersect(g.kind, g.parts, F.lit(rkind), G.parts_literal(rparts))
        shapes = shapes.where(F.coalesce(hit, F.lit(False)))
    return shapes


def cell_catalog(shapes: DataFrame) -> DataFrame:
    """Cells with an id 'source,index', shape kind and polygon area in squared degrees."""
    g = G.parse_wkt(F.col("shape"))
    area = F.when(g.isNull(), None).when(g.kind == "polygon", G.polygon_area(g.parts)).otherwise(F.lit(0.0))
    return shapes.select(F.concat_ws(",", "data_source", "data_source_index").alias("cell_id"),
                         *CELL, F.col("kind"), area.alias("area"))


# ---------------------------------------------------------------- tile join

def _tiles(box: Column, size: float, margin_x: Column | float = 0.0,
           margin_y: Column | float = 0.0) -> Column:
    mx = margin_x if isinstance(margin_x, Column) else F.lit(float(margin_x))
    my = margin_y if isinstance(margin_y, Column) else F.lit(float(margin_y))
    x0 = F.floor((box.minx - mx) / size)
    x1 = F.floor((box.maxx + mx) / size)
    y0 = F.floor((box.miny - my) / size)
    y1 = F.floor((box.maxy + my) / size)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda tx: F.transform(
        F.sequence(y0, y1), lambda ty: F.struct(tx.alias("tx"), ty.alias("ty")))))


def tile_pairs(left: DataFrame, right: DataFrame, size: float = DEFAULT_TILE,
               margin: float = 0.0, on: tuple[str, ...] = ()) -> DataFrame:
    """Candidate pairs of shapes whose boxes (widened by `margin`) overlap.

    Both sides need a `_box` struct(minx, miny, maxx, maxy) and the columns `on`, in which a pair agrees; other
    columns of the two sides must not clash. Each pair appears once.
    """
    lt = left.withColumn("_t", F.explode(_tiles(F.col("_box"), size, margin, margin)))
    rt = right.withColumnRenamed("_box", "_rbox") \
        .withColumn("_t", F.explode(_tiles(F.col("_rbox"), size, margin, margin)))
    joined = lt.join(rt, [*on, "_t"], "inner")
    lb, rb = F.col("_box"), F.col("_rbox")
    overlaps = (lb.minx - margin <= rb.maxx + margin) & (rb.minx - margin <= lb.maxx + margin) & \
        (lb.miny - margin <= rb.maxy + margin) & (rb.miny - margin <= lb.maxy + margin)
    corner_x = F.floor((F.greatest(lb.minx, rb.minx) - margin) / size)
    corner_y = F.floor((F.greatest(lb.miny, rb.miny) - margin) / size)
    own_tile = (F.col("_t.tx") == corner_x) & (F.col("_t.ty") == corner_y)
    return joined.where(overlaps & own_tile).drop("_t")


def _with_shape(df: DataFrame, wkt_col: str, prefix: str) -> DataFrame:
    parsed = df.withColumn("_g", G.parse_wkt(F.col(wkt_col)))
    return parsed.withColumn(f"{prefix}kind", F.col("_g.kind")).withColumn(f"{prefix}parts", F.col("_g.parts")) \
        .drop("_g").withColumn("_box", G.bbox(F.col(f"{prefix}parts")))


def cells_without_streets(shapes: DataFrame, register: DataFrame, size: float = DEFAULT_TILE) -> DataFrame:
    """Cells whose shape touches no register geometry; unparsable shapes are listed too."""
    cells = _with_shape(shapes.select(*CELL, "shape"), "shape", "c_")
    roads = _with_shape(register.select(F.col("WS_OIDN").alias("_sid"), "geometry")
                        .where(F.col("geometry").isNotNull()), "geometry", "r_").drop("geometry")
    parsed = cells.where(F.col("c_parts").isNotNull())
    pairs = tile_pairs(parsed, roads.where(F.col("r_parts").isNotNull()), size)
    touching = pairs.where(G.shapes_intersect(F.col("c_kind"), F.col("c_parts"),
                                              F.col("r_kind"), F.col("r_parts"))).select(*CELL).distinct()
    return shapes.select(*CELL).join(touching, CELL, "left_anti")


# ---------------------------------------------------------------- points

def _inside_strict(px: Column, py: Column, parts: Column) -> Column:
    on_edge = G.distance_to_boundary(px, py, parts) == 0
    return G.point_in_polygon(px, py, parts) & ~on_edge


def points_in_zone(points: DataFrame, zone_wkt: str, x: str = "Long", y: str = "Lat") -> DataFrame:
    """Points strictly inside the zone polygon (holes allowed); boundary points are out."""
    _, parts = G.parse_wkt_python(zone_wkt)
    zone = G.parts_literal(parts)
    return points.where(_inside_strict(F.col(x), F.col(y), zone))


def filter_intersecting(register: DataFrame, region_wkt: str) -> DataFrame:
    """Register rows whose geometry intersects the region (touching counts), kept whole."""
    rkind, rparts = G.parse_wkt_python(region_wkt)
    g = G.parse_wkt(F.col("geometry"))
    hit = G.shapes_intersect(g.kind, g.parts, F.lit(rkind), G.parts_literal(rparts))
    return register.where(F.col("geometry").isNotNull() & F.coalesce(hit, F.lit(False)))


def _metric_distance(px: Column, py: Column, kind: Column, parts: Column) -> Column:
    """Planar distance in metres on a local plane around the point's latitude."""
    p = G.to_local_metres(F.struct(px.alias("x"), py.alias("y")), py)
    local = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: G.to_local_metres(v, py))))
    d = G.distance_to_boundary(p.x, p.y, local)
    inside = (kind == "polygon") & G.point_in_polygon(px, py, parts)
    return F.when(inside, F.lit(0.0)).otherwise(d)


def nearby_streets(points: DataFrame, register: DataFrame, metres: float = 5.0,
                   size: float = DEFAULT_TILE) -> DataFrame:
    """Pairs of points and register lines or polygons within `metres`.

    The street side is widened by the distance (in degrees, conservatively for
    longitude) so every close pair meets in a shared tile.
    """
    pts = points.withColumn("_box", F.struct(F.col("Long").alias("minx"), F.col("Lat").alias("miny"),
                                             F.col("Long").alias("maxx"), F.col("Lat").alias("maxy")))
    roads = _with_shape(register.select("WS_OIDN", "geometry").where(F.col("geometry").isNotNull()),
                        "geometry", "r_").where(F.col("r_kind").isin("line", "polygon")).drop("geometry")
    dlat = G.metres_to_degrees_lat(metres) * 1.01
    pairs = _tile_pairs_widened(pts, roads, size, dlat)
    dist = _metric_distance(F.col("Long"), F.col("Lat"), F.col("r_kind"), F.col("r_parts"))
    out = pairs.withColumn("distance", dist).where(F.col("distance") <= F.lit(metres))
    return out.select(*[c for c in points.columns], "WS_OIDN", "distance")


def _tile_pairs_widened(points: DataFrame, shapes: DataFrame, size: float, dlat: float) -> DataFrame:
    """Point-shape candidates: the shape box grows by dlat and dlat / cos(lat)."""
    box = F.col("_box")
    lat = F.greatest(F.abs(box.miny), F.abs(box.maxy)) + F.lit(dlat)
    dlon = F.lit(dlat) / F.cos(F.radians(F.least(lat, F.lit(89.0))))
    wide = F.struct((box.minx - dlon).alias("minx"), (box.miny - dlat).alias("miny"),
                    (box.maxx + dlon).alias("maxx"), (box.maxy + dlat).alias("maxy"))
    shapes = shapes.withColumn("_box", wide)
    return tile_pairs(points, shapes, size)


def name_confidence(pairs: DataFrame, register: DataFrame, threshold: int = 80) -> DataFrame:
    """Similarity of the surveyed name to the street's left and right names, 0 to 100."""
    names = register.select("WS_OIDN", "LSTRNM", "RSTRNM")
    rows = pairs.join(names, "WS_OIDN", "left")
    score = name_score(F.col("Streetname"), F.col("LSTRNM"), F.col("RSTRNM"))
    return rows.withColumn("score", score).select(
        *[c for c in pairs.columns if c != "distance"], "score",
        (F.col("score") >= threshold).alias("confident"))


def map_match(points: DataFrame, register: DataFrame, metres: float = 5.0, threshold: int = 80) -> DataFrame:
    """Match each survey row to one street by distance and name, or give the reason.

    Outcomes: none_near, no_confident_name, ambiguous, matched.
    """
    tagged = points.select(*SURVEY_COLUMNS).withColumn("_row", F.monotonically_increasing_id())
    near = nearby_streets(tagged, register, metres)
    scored = name_confidence(near, register, threshold)
    per_row = scored.groupBy("_row").agg(
        F.count(F.lit(1)).alias("_near"),
        F.sum(F.col("confident").cast("int")).alias("_conf"),
        F.min(F.when(F.col("confident"), F.col("WS_OIDN"))).alias("_street"))
    out = tagged.join(per_row, "_row", "left")
    outcome = (F.when(F.coalesce(F.col("_near"), F.lit(0)) == 0, "none_near")
               .when(F.col("_conf") == 0, "no_confident_name")
               .when(F.col("_conf") >= 2, "ambiguous").otherwise("matched"))
    return out.select(*SURVEY_COLUMNS, outcome.alias("outcome"),
                      F.when(outcome == "matched", F.col("_street")).cast("long").alias("street_object_id"))


def match_share(matched: DataFrame) -> DataFrame:
    """Share of survey rows matched, as one row."""
    return matched.agg(F.count(F.lit(1)).alias("rows"),
                       F.sum((F.col("outcome") == "matched").cast("long")).alias("matched")) \
        .withColumn("share", F.try_divide(F.col("matched").cast("double"), F.col("rows").cast("double")))


# ---------------------------------------------------------------- lines against cells

def _cum_edges(parts: Column) -> Column:
    """Edges of all parts of a line with their planar length and the length before them."""
    es = F.transform(G.all_edges(parts), lambda e: F.struct(e.a.alias("a"), e.b.alias("b"), G.planar(e.a, e.b).alias("len")))
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("before"))
    before = F.aggregate(es, start, lambda acc, e: F.struct(
        (acc["sum"] + e.len).alias("sum"), F.concat(acc.before, F.array(acc["sum"])).alias("before")), lambda acc: acc.before)
    return F.zip_with(es, before, lambda e, cum: F.struct(e.a.alias("a"), e.b.alias("b"), e.len.alias("len"), cum.alias("cum")))


def _crossing_fractions(edges_col: str, ring_edges_col: str, total_col: str) -> Column:
    """Fractions of a line's planar length where its edges (with lengths and the length
    before them) cross any of the ring edges. Arguments name precomputed columns."""
    total = F.col(total_col)

    def cross(e, f):
        rx, ry = e.b.x - e.a.x, e.b.y - e.a.y
        sx, sy = f.b.x - f.a.x, f.b.y - f.a.y
        den = rx * sy - ry * sx
        qx, qy = f.a.x - e.a.x, f.a.y - e.a.y
        t = F.try_divide(qx * sy - qy * sx, den)
        u = F.try_divide(qx * ry - qy * rx, den)
        hit = (den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        return F.when(hit, (e.cum + t * e.len) / total)
    return F.flatten(F.transform(F.col(edges_col), lambda e: F.filter(
        F.transform(F.col(ring_edges_col), lambda f: cross(e, f)), lambda v: v.isNotNull())))


def _point_at(edges_col: str, frac: Column, total_col: str) -> Column:
    """The point at a fraction of the line's planar length."""
    d = frac * F.col(total_col)
    e = F.element_at(F.filter(F.col(edges_col), lambda x: x.cum <= d), -1)
    t = F.when(e.len > 0, (d - e.cum) / e.len).otherwise(F.lit(0.0))
    return F.struct((e.a.x + t * (e.b.x - e.a.x)).alias("x"), (e.a.y + t * (e.b.y - e.a.y)).alias("y"))


def _line_columns(df: DataFrame, parts_col: str = "l_parts") -> DataFrame:
    """Add the line's edges with lengths (`_le`), its planar length (`_ltot`) and the fractions of it at which
    a part begins that does not go on where the one before ended (`_gaps`)."""
    gap = F.transform(F.col("_le"), lambda e, i: F.when((i > 0) & (F.get("_le", i - 1)["b"] != e.a), e.cum / F.col("_ltot")))
    return df.withColumn("_le", _cum_edges(F.col(parts_col))) \
        .withColumn("_ltot", F.aggregate(F.col("_le"), F.lit(0.0), lambda acc, e: acc + e.len)) \
        .withColumn("_gaps", F.filter(gap, lambda v: v.isNotNull()))


def line_pieces(lines: DataFrame, polygons: DataFrame, size: float = DEFAULT_TILE,
                tol: float = 1e-5, id_col: str = "street_object_id") -> DataFrame:
    """Cut lines at every crossing with the polygons' boundaries and find each piece's polygons.

    `lines` has (id_col, l_parts, _box); `polygons` has (CELL, c_parts, _box).
    Returns (id_col, CELL, from_frac, to_frac, mid_inside) for each piece whose
    midpoint lies in a polygon within `tol`; `mid_inside` is false when it lies
    on the polygon's boundary only.
    """
    lines = _line_columns(lines)
    pairs = tile_pairs(lines, polygons, size, margin=tol) \
        .withColumn("_ce", G.all_edges(F.col("c_parts")))
    # The candidate pairs feed both the cut lists and the piece tests; they grow
    # with the network, not with the counts, and are computed once.
    pairs = pairs.withColumn("_fr", F.concat(_crossing_fractions("_le", "_ce", "_ltot"), "_gaps")).drop("_ce", "_gaps") \
        .checkpoint(eager=True)
    cuts = pairs.groupBy(id_col).agg(F.flatten(F.collect_list("_fr")).alias("_cuts"))
    cuts = cuts.withColumn("_cuts", F.array_sort(F.array_distinct(F.filter(F.concat(
        F.array(F.lit(0.0), F.lit(1.0)), F.col("_cuts")), lambda v: (v >= 0) & (v <= 1)))))
    n = F.size("_cuts")
    pieces = cuts.select(id_col, F.explode(F.zip_with(F.slice("_cuts", 1, n - 1), F.slice("_cuts", 2, n - 1),
                                                      lambda a, b: F.struct(a.alias("f"), b.alias("t"))))
                         .alias("_p")) \
        .where(F.col("_p.t") - F.col("_p.f") > 1e-12)
    tested = pieces.join(pairs.select(id_col, *CELL, "c_parts", "_le", "_ltot"), id_col, "inner")
    tested = tested.withColumn("_m", _point_at("_le", (F.col("_p.f") + F.col("_p.t")) / 2, "_ltot"))
    tested = tested.withColumn("_in", G.point_in_polygon(F.col("_m.x"), F.col("_m.y"), F.col("c_parts"))) \
        .withColumn("_near", G.distance_to_boundary(F.col("_m.x"), F.col("_m.y"), F.col("c_parts")))
    return (tested.where(F.col("_in") | (F.col("_near") <= tol))
            .select(id_col, *CELL, F.col("_p.f").alias("from_frac"), F.col("_p.t").alias("to_frac"),
                    (F.col("_in") & (F.col("_near") > 0)).alias("mid_inside")))


def cut_streets(register: DataFrame, shapes: DataFrame, size: float = DEFAULT_TILE,
                tol: float = 1e-5) -> DataFrame:
    """Split register lines at every border of the polygon cells; one row per piece and cell.

    Length is the piece's share of the street's haversine length.
    """
    lines = _with_shape(register.select(F.col("WS_OIDN").alias("street_object_id"), "geometry"),
                        "geometry", "l_").where(F.col("l_kind") == "line").drop("geometry")
    cells = _with_shape(shapes.where(F.col("kind") == "polygon").select(*CELL, "shape"), "shape", "c_") \
        .where(F.col("c_parts").isNotNull()).drop("shape")
    pieces = line_pieces(lines, cells, size, tol)
    hav = lines.select("street_object_id", G.path_length(F.col("l_parts"), G.haversine).alias("_len"))
    return pieces.join(hav, "street_object_id", "inner").select(
        "street_object_id", *CELL, "from_frac", "to_frac",
        ((F.col("to_frac") - F.col("from_frac")) * F.col("_len")).alias("length"))


# ---------------------------------------------------------------- line ends

def find_intersections(register: DataFrame, tol: float = 1e-5) -> DataFrame:
    """Group line ends within `tol` degrees of each other into intersections.

    Ends link when close; groups are connected sets of links, named by their
    smallest member (street, end). Lone ends give no row.
    """
    g = G.parse_wkt(F.col("geometry"))
    lines = register.select(F.col("WS_OIDN").alias("street_object_id"), g.alias("g")) \
        .where(F.col("g.kind") == "line")
    first = F.element_at(F.element_at(F.element_at(F.col("g.parts"), 1), 1), 1)
    last = F.element_at(F.element_at(F.element_at(F.col("g.parts"), -1), -1), -1)
    ends = lines.select("street_object_id", F.explode(F.array(
        F.struct(F.lit(0).alias("end"), first.alias("p")),
        F.struct(F.lit(1).alias("end"), last.alias("p")))).alias("_e")) \
        .select("street_object_id", F.col("_e.end").alias("end"), F.col("_e.p.x").alias("x"),
                F.col("_e.p.y").alias("y")) \
        .withColumn("node", F.col("street_object_id") * 2 + F.col("end")) \
        .withColumn("cx", F.floor(F.col("x") / tol)).withColumn("cy", F.floor(F.col("y") / tol))
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = ends.select(F.col("node").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"),
                        F.explode(shifts).alias("_s"), "cx", "cy") \
        .select("other", "ox", "oy", (F.col("cx") + F.col("_s.dx")).alias("cx"),
                (F.col("cy") + F.col("_s.dy")).alias("cy"))
    # There are nine probes for each end: both sides are dealt out by place, as neither would fit on every machine.
    links = spread(ends, "cx", "cy").join(spread(probe, "cx", "cy").hint("merge"), ["cx", "cy"], "inner") \
        .where((F.col("node") < F.col("other"))
               & (F.sqrt(F.pow(F.col("x") - F.col("ox"), 2) + F.pow(F.col("y") - F.col("oy"), 2)) <= tol)) \
        .select(F.col("node").alias("src"), F.col("other").alias("dst"))
    labels = connected_components(links)
    return labels.select(
        (F.floor(F.col("label") / 2)).cast("long").alias("group_street"),
        F.pmod(F.col("label"), F.lit(2)).cast("int").alias("group_end"),
        (F.floor(F.col("node") / 2)).cast("long").alias("street_object_id"),
        F.pmod(F.col("node"), F.lit(2)).cast("int").alias("end"))
