"""Secrets in whole texts, with DataFrame functions only.

Three kinds are reported wherever they stand: `assign` (a value assigned to a name such as password or api_key),
`access` (access key identifiers) and `hex` (long hexadecimal strings). Three weaker kinds are ordinary text on
their own and are reported only near their complement, at most SCOPE characters away:

- `key`, a long mixed string, near an identifier (`access` or `login`)
- `login`, a user or client name, near a secret (`assign`, `hex` or `key`)
- `endpoint`, a URL, near an identifier and near a secret
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.llm.buckets import sent_if_small
from streetpulse.session import shared_dir

SCOPE = 200

#: Kind: pattern, the group whose length counts, and the fewest characters it needs.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # Runs shorter than 24 are dropped anyway; a maximal run matches this pattern exactly if it is long enough.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}"
            r"={0,2}(?![A-Za-z0-9+/=_.-])", 0, 32),
    "login": (r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.+-]+)""", 2, 3),
    "endpoint": (r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 8),
}
KINDS = {**BASE, **WEAK}
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key")


def _found(text: Column, kind: str) -> Column:
    """Per match of a kind: characters since the match before, its length and that of the group that counts."""
    pattern, group, _ = KINDS[kind]
    lengths = lambda k: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(k)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), lengths(0).alias("length"), lengths(group).alias("value")),
                       lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("n"), x["gap"].alias("gap"),
                                             x["length"].alias("length"), x["value"].alias("value")))
    here = text.rlike(pattern) if kind != "endpoint" else text.contains("://") & text.rlike(pattern)
    return F.when(here, rows).otherwise(F.array().cast(
        "array<struct<kind:string,n:int,gap:int,length:int,value:int>>"))


def matches(docs: DataFrame) -> DataFrame:
    """All matches of all kinds, weak ones included: doc_id, kind, start and end in characters, end exclusive."""
    # The outer form, as for the plain one Spark searches all texts a second time to leave out those without a match.
    rows = docs.select("doc_id", F.explode_outer(F.concat(*[_found(F.col("text"), k) for k in KINDS])).alias("m")) \
        .select("doc_id", "m.*").where(F.col("length").isNotNull()).distinct()
    before = Window.partitionBy("doc_id", "kind").orderBy("n")
    least = F.element_at(F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[2])]), F.col("kind"))
    return rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)) \
        .where(F.col("value") >= least) \
        .select("doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def _near(weak: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of `weak` with one of `parts` at most SCOPE characters before or after them."""
    # Spans are cut into stretches of SCOPE characters; near ones share a stretch or have adjacent ones.
    stretch = lambda x: F.floor(x / SCOPE)
    wide = parts.select(F.col("doc_id").alias("d"), F.col("start").alias("s"), F.col("end").alias("e"), F.explode(
        F.sequence(stretch(F.col("start")) - 1, stretch(F.col("end")) + 1)).alias("at"))
    spread = weak.withColumn("at", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))))
    return spread.join(wide, (F.col("doc_id") == F.col("d")) & (spread["at"] == wide["at"])
                       & (F.col("s") - F.col("end") <= SCOPE) & (F.col("start") - F.col("e") <= SCOPE), "left_semi") \
        .drop("at").distinct()


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id, kind, start and end of every secret and of every weak candidate whose complement is near.

    `docs` has doc_id and text; a null text is empty, rows without a doc_id are left out, other columns are
    ignored, and repeated rows count once.
    """
    found = matches(docs.where("doc_id is not null").select("doc_id", "text")).checkpoint(eager=True)
    of = lambda *kinds: found.where(F.col("kind").isin(*kinds))
    linked = [_near(of("key"), of(*IDENTIFIERS)), _near(of("login"), of(*SECRETS)),
              _near(_near(of("endpoint"), of(*IDENTIFIERS)), of(*SECRETS))]
    return reduce(DataFrame.unionByName, linked, of(*BASE))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, a digest of the three certain kinds, and all spans as text."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = secret_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    none = F.array().cast("array<struct<start:bigint,order:bigint,end:bigint,kind:string>>")
    return docs.where("doc_id is not null").select("doc_id").join(spans, "doc_id", "left") \
        .withColumn("spans", F.coalesce("spans", none)) \
        .select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE], F.sha2(listed(base), 256).alias("base_sha256"),
                listed(F.col("spans")).alias("spans"), *[count(k).alias(f"n_{k}") for k in WEAK])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every reported span replaced by its kind in square brackets; n_chars, if there, is renewed.

    Overlapping spans are replaced as one, by the kind of the first. Texts without spans stay as they are. Every row
    is masked by its own text, whether it has a doc_id, shares it with others or has none.
    """
    # Two hashes of the text and the doc_id, if any, tell texts apart; columns of `docs` are only read as `row`.
    key = F.concat_ws(":", "doc_id", F.xxhash64("text"), F.hash("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("_key"), "text")
    first = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    seen = F.max("end").over(first.rowsBetween(Window.unboundedPreceding, -1))
    spans = secret_spans(docs.select(key.alias("doc_id"), "text")).withColumn("new", F.when(F.col("start") < seen, 0).otherwise(1)) \
        .withColumn("part", F.sum("new").over(first)) \
        .groupBy("doc_id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                       F.min_by("kind", F.struct("start", -F.col("end"), "kind")).alias("kind")) \
        .groupBy(F.col("doc_id").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("_spans"))
    after = lambda i: F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["end"])
    masked = F.concat(F.array_join(F.transform("_spans", lambda s, i: F.concat(
        F.substring("text", (after(i) + 1).cast("int"), (s["start"] - after(i)).cast("int")), F.lit("["), s["kind"], F.lit("]"))), ""),
        F.substring("text", (F.element_at("_spans", -1)["end"] + 1).cast("int"), F.length("text")))
    out = rows.join(sent_if_small(spans), "_key", "left").select("row", F.when(F.col("_spans").isNotNull(), masked).alias("_masked"))
    new = {"text": F.col("_masked"), "n_chars": F.length("_masked")}
    return out.select(*[F.coalesce(new[c].cast(docs.schema[c].dataType), F.col("row")[c]).alias(c) if c in new
                        else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in the documents table."""
    shared_dir(spark)
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
