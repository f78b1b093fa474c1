"""Geometry as Spark column expressions.

A shape is a struct of `kind` ('point', 'line', 'polygon'), `multi` and
`parts`: an array of parts, each an array of rings, each an array of
vertices struct<x, y>. Lines and points have one ring per part; a polygon's
first ring is its exterior, the others holes. x is longitude, y latitude.

WKT is parsed with string functions and higher-order functions, so all of it
runs inside the JVM next to the data.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PARTS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

EARTH_RADIUS_HAVERSINE = 6373000.0
EARTH_RADIUS_LOCAL = 6371000.0

_TYPES = "MULTIPOLYGON|MULTILINESTRING|MULTIPOINT|POLYGON|LINESTRING|POINT"


def _depth(typ: Column, norm: Column) -> Column:
    return (F.when(typ.isin("POINT", "LINESTRING"), 1)
            .when(typ.isin("POLYGON", "MULTILINESTRING"), 2)
            .when(typ == "MULTIPOLYGON", 3)
            .when((typ == "MULTIPOINT") & norm.startswith("(("), 2)
            .when(typ == "MULTIPOINT", 1))


def parse_wkt(wkt: Column) -> Column:
    """WKT text to struct<kind, multi, parts>; null for null or unparsable text.

    Z and M values are dropped; ring vertices keep their stored order and a
    polygon ring keeps its closing vertex. A one-part MULTILINESTRING becomes a
    plain line with multi = false; other MULTI types have multi = true.
    """
    text = F.upper(F.trim(wkt))
    typ = F.regexp_extract(text, rf"^({_TYPES})\b", 1)
    body = F.regexp_replace(text, rf"^({_TYPES})\s*(ZM|Z|M)?\s*", "")
    norm = F.regexp_replace(body, r"\s*([(),])\s*", "$1")
    depth = _depth(typ, norm)
    wrapped = F.concat(F.repeat(F.lit("("), 3 - depth), norm, F.repeat(F.lit(")"), 3 - depth))
    inner = F.regexp_extract(wrapped, r"^\(\(\((.+)\)\)\)$", 1)

    def vertex(v):
        nums = F.split(F.trim(v), r"\s+")
        return F.struct(F.try_element_at(nums, F.lit(1)).try_cast("double").alias("x"),
                        F.try_element_at(nums, F.lit(2)).try_cast("double").alias("y"))

    parts = F.transform(F.split(inner, r"\)\),\(\("),
                        lambda p: F.transform(F.split(p, r"\),\("),
                                              lambda r: F.transform(F.split(r, ","), vertex)))
    # A MULTIPOINT written without inner parentheses lists one vertex per part.
    loose_points = (typ == "MULTIPOINT") & (depth == 1)
    parts = F.when(loose_points, F.transform(F.element_at(F.element_at(parts, 1), 1),
                                             lambda v: F.array(F.array(v)))).otherwise(parts)
    # Each line of a MULTILINESTRING is a part of its own.
    parts = F.when(typ == "MULTILINESTRING", F.transform(F.element_at(parts, 1), lambda line: F.array(line))).otherwise(parts)
    bad = F.exists(F.flatten(F.flatten(parts)), lambda v: v.x.isNull() | v.y.isNull())
    ok = (typ != "") & (inner != "") & ~bad
    kind = (F.when(typ.endswith("POINT"), "point").when(typ.endswith("LINESTRING"), "line")
            .when(typ.endswith("POLYGON"), "polygon"))
    multi = typ.startswith("MULTI") & ~((typ == "MULTILINESTRING") & (F.size(parts) == 1))
    return F.when(ok, F.struct(kind.alias("kind"), multi.alias("multi"), parts.alias("parts"))) \
        .otherwise(F.lit(None).cast(T.StructType([
            T.StructField("kind", T.StringType()), T.StructField("multi", T.BooleanType()),
            T.StructField("parts", PARTS)])))


def wkt_kind(wkt: Column) -> Column:
    """'point', 'line' or 'polygon' of a WKT text (no full parse)."""
    typ = F.regexp_extract(F.upper(F.trim(wkt)), rf"^({_TYPES})\b", 1)
    return (F.when(typ.endswith("POINT"), "point").when(typ.endswith("LINESTRING"), "line")
            .when(typ.endswith("POLYGON"), "polygon"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring: array<struct<a, b>>."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n),
                      lambda p, q: F.struct(p.alias("a"), q.alias("b")))


def all_edges(parts: Column) -> Column:
    """Edges of every ring of every part."""
    return F.flatten(F.transform(F.flatten(parts), edges))


def exterior_rings(parts: Column) -> Column:
    return F.transform(parts, lambda p: F.element_at(p, 1))


def vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def haversine(a: Column, b: Column, radius: float = EARTH_RADIUS_HAVERSINE) -> Column:
    """Great-circle distance between two lon/lat vertices in metres."""
    lat1, lat2 = F.radians(a.y), F.radians(b.y)
    dlat = lat2 - lat1
    dlon = F.radians(b.x) - F.radians(a.x)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def planar(a: Column, b: Column) -> Column:
    return F.sqrt(F.pow(b.x - a.x, 2) + F.pow(b.y - a.y, 2))


def ring_length(ring: Column, metric=planar) -> Column:
    return _sum(F.transform(edges(ring), lambda e: metric(e.a, e.b)))


def path_length(parts: Column, metric=planar) -> Column:
    """Length along lines, or along polygon exteriors, summed over parts."""
    rings = F.transform(parts, lambda p: F.element_at(p, 1))
    return _sum(F.transform(rings, lambda r: ring_length(r, metric)))


def _cross(e: Column, o: Column) -> Column:
    """Twice the signed area of edge e and point o; a near o keeps the digits that far coordinates would lose."""
    return (e.a.x - o.x) * (e.b.y - o.y) - (e.b.x - o.x) * (e.a.y - o.y)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, positive when counter-clockwise."""
    return _sum(F.transform(edges(ring), lambda e: _cross(e, F.element_at(ring, 1)))) / 2


def polygon_area(parts: Column) -> Column:
    """Absolute area: exterior minus holes, summed over parts (coordinate units squared)."""
    def part_area(p):
        ext = F.abs(ring_signed_area(F.element_at(p, 1)))
        holes = _sum(F.transform(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))),
                                 lambda r: F.abs(ring_signed_area(r))))
        return ext - holes
    return _sum(F.transform(parts, part_area))


def _ring_moments(ring: Column) -> Column:
    """struct(a, mx, my): signed area and first moments of a closed ring."""
    o = F.element_at(ring, 1)
    terms = F.transform(edges(ring), lambda e: F.struct(
        (_cross(e, o) / 2).alias("a"),
        ((e.a.x + e.b.x + o.x) * _cross(e, o) / 6).alias("mx"),
        ((e.a.y + e.b.y + o.y) * _cross(e, o) / 6).alias("my")))
    return F.aggregate(terms, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                       lambda acc, t: F.struct((acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"),
                                               (acc.my + t.my).alias("my")))


def polygon_centroid(parts: Column) -> Column:
    """Area centroid of polygons with holes: struct(x, y)."""
    def signed(m, sign):
        # orient each ring's contribution by the sign of its area: exteriors add, holes subtract
        s = F.when(m.a < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * sign
        return F.struct((m.a * s).alias("a"), (m.mx * s).alias("mx"), (m.my * s).alias("my"))
    rings = F.flatten(F.transform(parts, lambda p: F.transform(
        p, lambda r, i: signed(_ring_moments(r), F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))))))
    tot = F.aggregate(rings, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                      lambda acc, t: F.struct((acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"),
                                              (acc.my + t.my).alias("my")))
    return F.struct(F.try_divide(tot.mx, tot.a).alias("x"), F.try_divide(tot.my, tot.a).alias("y"))


def line_centroid(parts: Column) -> Column:
    """Mean of edge midpoints weighted by planar edge length: struct(x, y)."""
    es = F.flatten(F.transform(parts, lambda p: edges(F.element_at(p, 1))))
    acc0 = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    tot = F.aggregate(es, acc0, lambda acc, e: F.struct(
        (acc.w + planar(e.a, e.b)).alias("w"),
        (acc.x + planar(e.a, e.b) * (e.a.x + e.b.x) / 2).alias("x"),
        (acc.y + planar(e.a, e.b) * (e.a.y + e.b.y) / 2).alias("y")))
    return F.struct(F.try_divide(tot.x, tot.w).alias("x"), F.try_divide(tot.y, tot.w).alias("y"))


def bbox(parts: Column) -> Column:
    """struct(minx, miny, maxx, maxy) of all vertices."""
    vs = vertices(parts)
    xs = F.transform(vs, lambda v: v.x)
    ys = F.transform(vs, lambda v: v.y)
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


def orient(a, b, px, py) -> Column:
    """Cross product sign of (b - a) x (p - a)."""
    return (b.x - a.x) * (py - a.y) - (b.y - a.y) * (px - a.x)


def on_segment(px, py, e, tol: float = 0.0) -> Column:
    """True when the point lies on the closed segment (within `tol` in coordinate units)."""
    return point_segment_distance(px, py, e.a, e.b) <= F.lit(tol)


def point_segment_distance(px, py, a, b) -> Column:
    dx, dy = b.x - a.x, b.y - a.y
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - a.x) * dx + (py - a.y) * dy) / len2)))
    qx, qy = a.x + t * dx, a.y + t * dy
    return F.sqrt(F.pow(px - qx, 2) + F.pow(py - qy, 2))


def point_in_polygon(px, py, parts: Column) -> Column:
    """Even-odd test against every ring of each part; true when inside any part.

    Points exactly on the boundary may go either way; combine with
    `distance_to_boundary` where the boundary matters.
    """
    def crosses(e):
        return ((e.a.y > py) != (e.b.y > py)) & \
            (px < F.try_divide((e.b.x - e.a.x) * (py - e.a.y), e.b.y - e.a.y) + e.a.x)

    def part_inside(p):
        es = F.flatten(F.transform(p, edges))
        return F.pmod(F.size(F.filter(es, crosses)), F.lit(2)) == 1
    return F.exists(parts, part_inside)


def distance_to_boundary(px, py, parts: Column) -> Column:
    """Smallest planar distance from the point to any edge (coordinate units)."""
    return F.array_min(F.transform(all_edges(parts), lambda e: point_segment_distance(px, py, e.a, e.b)))


def segments_intersect(a, b, c, d) -> Column:
    """Closed segments ab and cd share a point (touching and overlap included)."""
    o1 = orient(a, b, c.x, c.y)
    o2 = orient(a, b, d.x, d.y)
    o3 = orient(c, d, a.x, a.y)
    o4 = orient(c, d, b.x, b.y)
    proper = (o1 * o2 <= 0) & (o3 * o4 <= 0)
    colinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    overlap = (F.greatest(F.least(a.x, b.x), F.least(c.x, d.x)) <= F.least(F.greatest(a.x, b.x), F.greatest(c.x, d.x))) & \
        (F.greatest(F.least(a.y, b.y), F.least(c.y, d.y)) <= F.least(F.greatest(a.y, b.y), F.greatest(c.y, d.y)))
    return proper & (~colinear | overlap)


def shapes_intersect(kind_a: Column, parts_a: Column, kind_b: Column, parts_b: Column) -> Column:
    """Closed shapes share a point: an edge crossing or touching, or one inside the other."""
    ea, eb = all_edges(parts_a), all_edges(parts_b)
    crossing = F.exists(ea, lambda e: F.exists(eb, lambda f: segments_intersect(e.a, e.b, f.a, f.b)))
    va, vb = vertices(parts_a), vertices(parts_b)
    a_in_b = (kind_b == "polygon") & F.exists(va, lambda v: point_in_polygon(v.x, v.y, parts_b))
    b_in_a = (kind_a == "polygon") & F.exists(vb, lambda v: point_in_polygon(v.x, v.y, parts_a))
    point_on = lambda kp, vp, pp: (kp == "point") & F.exists(
        vp, lambda v: F.coalesce(distance_to_boundary(v.x, v.y, pp), F.lit(1.0)) == 0)
    return crossing | a_in_b | b_in_a | point_on(kind_a, va, parts_b) | point_on(kind_b, vb, parts_a) | \
        ((kind_a == "point") & (kind_b == "point") &
         F.exists(va, lambda v: F.exists(vb, lambda w: (v.x == w.x) & (v.y == w.y))))


def parts_literal(parts: list) -> Column:
    """A Python parts list ([[[(x, y), ...]]]) as a literal column."""
    return F.array(*[F.array(*[F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"))
                                         for x, y in ring]) for ring in part]) for part in parts])


def parse_wkt_python(wkt: str) -> tuple[str, list]:
    """Parse a small WKT parameter (a zone or region) on the driver: (kind, parts)."""
    text = wkt.strip().upper()
    m = re.match(rf"^({_TYPES})\s*(ZM|Z|M)?\s*(.*)$", text, re.S)
    if not m:
        raise ValueError(f"not WKT: {wkt[:40]}")
    typ, body = m.group(1), m.group(3)
    kind = "point" if typ.endswith("POINT") else "line" if typ.endswith("LINESTRING") else "polygon"

    def nest(s):
        s = s.strip()
        if s.startswith("("):
            depth, items, cur = 0, [], ""
            inner = s[1:-1]
            for ch in inner:
                if ch == "(":
                    depth += 1
                elif ch == ")":
                    depth -= 1
                if ch == "," and depth == 0:
                    items.append(cur)
                    cur = ""
                else:
                    cur += ch
            items.append(cur)
            return [nest(i) for i in items]
        nums = s.split()
        return (float(nums[0]), float(nums[1]))

    tree = nest(body)
    if typ in ("POINT", "LINESTRING"):
        parts = [[tree]]
    elif typ in ("POLYGON", "MULTILINESTRING"):
        parts = [tree] if typ == "POLYGON" else [[line] for line in tree]
    elif typ == "MULTIPOINT":
        parts = [[[p if isinstance(p, tuple) else p[0]]] for p in tree]
    else:
        parts = tree
    return kind, parts


def box_wkt(min_x: float, min_y: float, max_x: float, max_y: float) -> str:
    return (f"POLYGON (({min_x} {min_y}, {max_x} {min_y}, {max_x} {max_y}, "
            f"{min_x} {max_y}, {min_x} {min_y}))")


def to_local_metres(v, lat0: Column) -> Column:
    """Map a lon/lat vertex to a local plane in metres around latitude lat0."""
    return F.struct((F.lit(EARTH_RADIUS_LOCAL) * F.radians(v.x) * F.cos(F.radians(lat0))).alias("x"),
                    (F.lit(EARTH_RADIUS_LOCAL) * F.radians(v.y)).alias("y"))


def metres_to_degrees_lat(metres: float) -> float:
    return metres / (EARTH_RADIUS_LOCAL * math.pi / 180)
