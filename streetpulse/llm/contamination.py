"""Benchmark passages in training documents, with DataFrame functions only.

A document holds a benchmark item if some window with as many words as the item has a weighted similarity of
0.75 or more to it: the sum over all five-word shingles of the smaller count, divided by that of the larger.

1. A window starts at every shingle that some item of its size has, or ends with the text if it would pass its
   end. Some most similar window is always among these: another can be moved on to its first shared shingle without
   losing any. Windows with fewer shared shingles than the similarity needs are left out.
2. Windows and items get 64-bit SimHash fingerprints. Fingerprints of one size that differ in at most 20 bits
   agree in at least one of 21 blocks of three bits; a join on these blocks misses none of them. At the threshold
   the expected difference is 11 bits, so one such pair in a thousand lies beyond the radius.
3. The pairs within the radius are verified on their shingles.

Arrays are exploded with the outer functions: for the others Spark adds a filter on the array's size, which would
compute all its shingles a second time, and each word list once for every shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.buckets import sent_if_small
from streetpulse.session import shared_dir

SHINGLE_WORDS = 5
SIMILAR = 0.75
RADIUS, BLOCK_BITS = 20, 3


def _words(df: DataFrame) -> DataFrame:
    """Adds `words`: the text's words with letters in lower case."""
    return df.withColumn("words", F.filter(F.split(F.lower("text"), "[ \\t-\\r]+"), lambda w: w != ""))


def _shingles(df: DataFrame) -> DataFrame:
    """Replaces `words` by `n_words` and `shingles`, the hash of the five words from each place on.

    Fewer words are one shingle, which only a text of the same few words has. Without words there are none.
    """
    word = lambda i, k: F.get("words", i + k)
    hashed = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
                         lambda i: F.xxhash64(*[word(i, k) for k in range(SHINGLE_WORDS)]))
    return df.withColumn("n_words", F.size("words")) \
        .withColumn("shingles", F.when(F.size("words") >= SHINGLE_WORDS, hashed)
                    .when(F.size("words") > 0, F.array(F.xxhash64("words")))).drop("words", "text")


def _n_shingles(words: Column) -> Column:
    return F.greatest(F.lit(1), words - SHINGLE_WORDS + 1)


def _starts(at: Column, doc_words: Column, size: Column) -> Column:
    """Where windows of `size` words may be similar to an item, given the sorted places `at` of shared shingles."""
    width = F.least(_n_shingles(size), _n_shingles(doc_words))
    least = F.ceil(SIMILAR / (1 + SIMILAR) * (width + _n_shingles(size)) - 1e-9).cast("int")
    last = F.greatest(F.lit(0), doc_words - size)
    inside = F.transform(at, lambda x, i: F.when((x <= last) & (F.get(at, i + least - 1) < x + width), x))
    final = F.when(F.get(at, F.size(at) - least) >= last, last)
    return F.array_distinct(F.array_compact(F.concat(inside, F.array(final))))


def _fingerprint(shingles: Column) -> Column:
    """64-bit SimHash: each bit is the majority of that bit in all shingles."""
    bit = lambda x, b: F.call_function("shiftright", x, b).bitwiseAND(F.lit(1))
    ones = lambda b: F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + bit(x, b))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(
        F.when(2 * ones(b) > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))))


def _blocks(fingerprint: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda j: F.struct(j.alias("j"), F.call_function(
        "shiftright", fingerprint, j * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits")))


def _similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller counts of each shingle over that of the larger."""
    count = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item it holds: doc_id, item_id, start_word, n_words, similarity.

    `docs` has doc_id and text, `items` has item_id and text; other columns are ignored. The most similar window
    is returned, the first of equals. Fewer than five words say too little inside a longer text: such an item is found
    only where it is the whole text. Null and empty texts and rows without an id match nothing. Repeated rows count once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = _shingles(_words(items.where("item_id is not null").select("item_id", "text").distinct())) \
        .checkpoint(eager=True).where("shingles is not null")
    places = sent_if_small(items.select("n_words", F.explode_outer("shingles").alias("shingle")).distinct())
    found = _shingles(_words(docs)).select("doc_id", F.col("n_words").alias("doc_words"),
                                           F.posexplode_outer("shingles").alias("at", "shingle"))
    shared = found.join(places, "shingle").groupBy("doc_id", "doc_words", "n_words") \
        .agg(F.sort_array(F.collect_set("at")).alias("at"))
    windows = shared.select("doc_id", F.col("n_words").alias("size"), F.explode(
        _starts(F.col("at"), F.col("doc_words"), F.col("n_words"))).alias("start_word"))
    by_doc = sent_if_small(windows.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "size")).alias("windows")))
    windows = _shingles(_words(docs.join(by_doc, "doc_id"))) \
        .select("doc_id", "shingles", F.explode_outer("windows").alias("w")) \
        .select("doc_id", "w.*", F.slice("shingles", F.col("w.start_word") + 1, _n_shingles(F.col("w.size"))).alias("a")) \
        .withColumn("print_a", _fingerprint(F.col("a"))) \
        .withColumn("block", F.explode_outer(_blocks(F.col("print_a"))))
    prints = sent_if_small(items.select("item_id", F.col("n_words").alias("size"), F.col("shingles").alias("b"))
                            .withColumn("print_b", _fingerprint(F.col("b")))
                            .withColumn("block", F.explode_outer(_blocks(F.col("print_b")))))
    near = windows.join(prints, ["size", "block"]) \
        .where(F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= RADIUS) \
        .dropDuplicates(["doc_id", "start_word", "item_id"]) \
        .withColumn("similarity", _similarity(F.col("a"), F.col("b"))).where(F.col("similarity") >= SIMILAR)
    best = F.max_by(F.struct("start_word", F.col("size").alias("n_words"), "similarity"),
                    F.struct("similarity", -F.col("start_word")))
    return near.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    shared_dir(spark)
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
