"""Phrases of two to five words that stand together far more often than their parts would by chance, per language.

Texts are split into pieces at `.,;:!?` and line breaks, with A-Z in lower case; a phrase never crosses a piece.
With `n` words in a language, a phrase found `a` times whose first words are found `l` times and whose other words
`r` times scores 1000 * a * n / (l * r), rounded down, at the cut where that is lowest.

Every phrase that begins with a word found f times scores at most 1000 * n / f, as l is f at the first cut and r is at
least a. So first words are expanded best bound first, from the rarest to the most frequent:

1. Words are counted. Each round takes the rarest first words not expanded yet and grows the phrases that begin with
   them; a longer phrase is counted only where the first two words are frequent enough themselves.
2. A phrase whose occurrences all have the same neighbour on one side is only a part of a longer one and is dropped.
3. The counts of the parts that begin elsewhere are fetched for those phrases that can still reach the list: their
   bound, with `a` in place of an unknown `r`, is at least the score that the last place has by then.
4. A language is settled when its last place scores more than the bound of every first word left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.llm.buckets import sent_if_small
from streetpulse.llm.words import runs, text_slices
from streetpulse.session import scratch_path, shared_dir

LEAST, LONGEST, PLACES = 100, 5, 2_000
#: Share of a language's words that the first round expands; each later round takes four times as many.
FIRST_SHARE = 1 / 8
#: First words or pairs sent to the tasks; with more of them the tasks return all contexts, which are joined instead.
SENT = 1_000_000

#: Bytes with A-Z in lower case; blanks and piece ends become two bytes that UTF-8 never has.
_BLANK, _BREAK = 254, 255
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(b" \t")] = _BLANK
_FOLDED[list(b".,;:!?\n\v\f\r")] = _BREAK

_WORDS = [f"w{k}" for k in range(LONGEST)]
_CONTEXT = pa.schema([(c, pa.string()) for c in ["lang", "before", *_WORDS]])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """For some texts of one language at a time: each word's number, the words that the numbers stand for, its piece."""
    for batch in batches:
        langs = pc.fill_null(batch.column("lang"), "und")
        for lang in langs.unique():
            for _, data, bounds in text_slices(iter([batch.filter(pc.equal(langs, lang))])):
                data = _FOLDED[data]
                starts, ends = runs(data < _BLANK, bounds)
                # Without the separators, the bytes of all words lie one after another.
                words = pa.StringArray.from_buffers(
                    len(starts), pa.py_buffer(np.append(0, np.cumsum(ends - starts)).astype(np.int32)),
                    pa.py_buffer(data[data < _BLANK])).dictionary_encode()
                breaks = data == _BREAK
                piece = np.cumsum(breaks)[starts] + np.searchsorted(bounds, starts, "right") if len(starts) else starts
                yield lang.as_py(), words.indices.to_numpy(), words.dictionary, piece


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words, _ in _tokens(batches):
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.string()),
                                          pa.array(np.bincount(ids, minlength=len(words)))], ["lang", "phrase", "f"])


def _contexts(batches: Iterator[pa.RecordBatch], starts: dict[str, list[pa.Array]] | None) -> Iterator[pa.RecordBatch]:
    """The word before and the four after every word, within its piece, where the first words are among `starts`.

    `starts` has the first words of each language, or the first and the second ones of pairs.
    """
    for lang, ids, words, piece in _tokens(batches):
        at = np.arange(len(ids))
        if starts is not None:
            if lang not in starts:
                continue
            known = [pc.fill_null(pc.index_in(sought, words), -1).to_numpy().astype(np.int64) for sought in starts[lang]]
            if len(known) == 1:
                at = np.flatnonzero(np.isin(ids, known[0]))
            else:
                there = (known[0] >= 0) & (known[1] >= 0)
                pairs = ids[:-1].astype(np.int64) * len(words) + ids[1:]
                at = np.flatnonzero(np.isin(pairs, (known[0] * len(words) + known[1])[there]))

        def neighbour(k: int) -> pa.Array:
            to = np.clip(at + k, 0, max(len(ids) - 1, 0))
            there = (to == at + k) & (piece[to] == piece[at])
            return words.take(pa.array(ids[to], mask=~there)).cast(pa.string())

        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()),
                                          *[neighbour(k) for k in range(-1, LONGEST)]], schema=_CONTEXT)


def _found(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """Contexts of all places where a row of `starts` (lang, w0 and perhaps w1) stands."""
    columns = starts.columns
    rows = starts.limit(SENT + 1).toArrow()
    sent = None
    if rows.num_rows <= SENT:
        sent = {lang.as_py(): [part.column(c).combine_chunks() for c in columns[1:]] for lang in rows["lang"].unique()
                for part in [rows.filter(pc.equal(rows["lang"], lang))]}
    found = docs.mapInArrow(partial(_contexts, starts=sent), ", ".join(f"{c} string" for c in _CONTEXT.names))
    return found if sent is not None else found.join(starts, columns, "left_semi")


def _written(contexts: DataFrame) -> DataFrame:
    """The same rows from files below the shared folder: by column, repeated words take a fraction of a checkpoint's space."""
    path = scratch_path(contexts.sparkSession, "phrase-contexts")
    contexts.write.option("compression", "zstd").parquet(path)
    return contexts.sparkSession.read.schema(contexts.schema).parquet(path)


def _phrases(contexts: DataFrame, longest: int) -> DataFrame:
    """One row for each phrase of two words or more that begins a context: lang, phrase, before and after."""
    options = [F.when(F.col(_WORDS[m - 1]).isNotNull(), F.struct(
        F.concat_ws(" ", *_WORDS[:m]).alias("phrase"), "before",
        (F.col(_WORDS[m]) if m < LONGEST else F.lit(None).cast("string")).alias("after"))) for m in range(2, longest + 1)]
    return contexts.select("lang", F.explode(F.array(*options)).alias("p")).where("p is not null").select("lang", "p.*")


def _candidates(contexts: DataFrame, least: int) -> DataFrame:
    """lang, phrase, a and whole of the phrases found `least` times; whole is false for mere parts of longer ones."""
    pairs = contexts.where("w1 is not null").groupBy("lang", "w0", "w1").count().where(F.col("count") >= least)
    kept = contexts.join(sent_if_small(pairs.select("lang", "w0", "w1")), ["lang", "w0", "w1"], "left_semi")
    always = lambda c: (F.count(c) == F.count("*")) & (F.min(c) == F.max(c))
    part = F.coalesce(always("before"), F.lit(False)) | F.coalesce(always("after"), F.lit(False))
    return _phrases(kept, LONGEST).groupBy("lang", "phrase").agg(F.count("*").alias("a"), part.alias("part")) \
        .where(F.col("a") >= least) \
        .select("lang", "phrase", "a", ((F.size(F.split("phrase", " ")) == LONGEST) | ~F.col("part")).alias("whole"))


def _score(r: str) -> Column:
    # Decimals of 38 digits hold the products, which pass 64 bits.
    return F.expr(f"(1000 * cast(a as decimal(20, 0)) * n) div (cast(l as decimal(20, 0)) * {r})")


def _last_place(scored: DataFrame, places: int) -> dict[str, int]:
    """The score of the last place of each language whose list is full."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    return {r.lang: r.score for r in scored.select("lang", "score", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= places).where(F.col("rank") == places).collect()}


def _scored(docs: DataFrame, found: DataFrame, words: DataFrame, totals: DataFrame, before: DataFrame | None,
            places: int) -> DataFrame:
    """Whole phrases that may reach the list, with the counts and score of their lowest-scoring cut."""
    split = F.split("phrase", " ")
    cut = F.explode(F.transform(F.sequence(F.lit(1), F.size(split) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(split, 1, k), " ").alias("first"),
        F.array_join(F.slice(split, k + 1, F.size(split) - k), " ").alias("rest"))))
    counts = found.select("lang", "phrase", F.col("a").alias("f")).unionByName(words)
    cuts = found.where("whole").select("lang", "phrase", "a", cut.alias("c")).select("lang", "phrase", "a", "c.*") \
        .join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]) \
        .join(words.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"], "left") \
        .join(F.broadcast(totals), "lang").checkpoint(eager=True)
    lowest = lambda rows: rows.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    scored = lowest(cuts.where("not contains(rest, ' ') and not contains(first, ' ')").withColumn("score", _score("r")))

    longer = cuts.where("size(split(phrase, ' ')) > 2").withColumn("most", _score("coalesce(r, a)"))
    bar = _last_place(scored if before is None else scored.unionByName(before), places)
    if bar:
        bars = F.broadcast(docs.sparkSession.createDataFrame(list(bar.items()), "lang string, bar long"))
        hopeful = longer.groupBy("lang", "phrase").agg(F.min("most").alias("most")).join(bars, "lang", "left") \
            .where("bar is null or most >= bar").select("lang", "phrase")
        longer = longer.join(hopeful, ["lang", "phrase"], "left_semi")
    longer = longer.checkpoint(eager=True)
    wanted = longer.where("r is null").select("lang", F.col("rest").alias("phrase")).distinct().checkpoint(eager=True)
    if not wanted.isEmpty():
        pairs = wanted.select("lang", F.split("phrase", " ")[0].alias("w0"), F.split("phrase", " ")[1].alias("w1")).distinct()
        rests = _phrases(_found(docs, pairs), LONGEST - 1).join(sent_if_small(wanted), ["lang", "phrase"], "left_semi") \
            .groupBy("lang", F.col("phrase").alias("rest")).agg(F.count("*").alias("others"))
        longer = longer.join(rests, ["lang", "rest"], "left").withColumn("r", F.coalesce("r", "others"))
    return scored.unionByName(lowest(longer.withColumn("score", _score("r"))))


def collocations(docs: DataFrame, places: int = PLACES, least: int = LEAST) -> DataFrame:
    """The first `places` phrases of each language by score, then count, then text, among those found `least` times.

    `docs` has text and lang; a null lang is `und`, a null or empty text has no words, repeated rows count each time,
    and other columns are ignored. Returns lang, rank (from 1), phrase, a, l, r, n and score. A language without a
    phrase that is frequent enough has no rows.
    """
    docs = docs.select("text", "lang")
    # Most different words are rare; they only count for the total and share a row without a word.
    words = docs.mapInArrow(_word_counts, "lang string, phrase string, f long").groupBy("lang", "phrase") \
        .agg(F.sum("f").alias("f")).groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase")) \
        .agg(F.sum("f").alias("f")).checkpoint(eager=True)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n")).checkpoint(eager=True)
    words = words.where("phrase is not null")
    # Counts doubling from band to band: a few dozen rows for each language.
    band = F.floor(F.log2(F.col("f") / least)).cast("int")
    bands: dict[str, list] = {}
    for row in words.groupBy("lang", band.alias("band")).agg(F.sum("f").alias("total"), F.min("f").alias("rarest"),
                                                             F.max("f").alias("commonest")).orderBy("lang", "band").collect():
        bands.setdefault(row.lang, []).append(row)
    size = {r.lang: r.n for r in totals.where(F.col("lang").isin(list(bands))).collect()}

    done, share = None, FIRST_SHARE
    while bands:
        limits = []
        for lang, left in bands.items():
            total, rarest = 0, left[0].rarest
            while left and (not total or total + left[0].total <= share * size[lang]):
                last = left.pop(0)
                total += last.total
            limits.append((lang, rarest, last.commonest))
        frontier = words.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, lo long, hi long")), "lang") \
            .where("f between lo and hi").select("lang", F.col("phrase").alias("w0"))
        contexts = _written(_found(docs, frontier).where("w1 is not null"))
        found = _candidates(contexts, least).checkpoint(eager=True)
        scored = _scored(docs, found, words, totals, done, places)
        done = (scored if done is None else done.unionByName(scored)).checkpoint(eager=True)
        last_place = _last_place(done, places)
        bands = {lang: left for lang, left in bands.items()
                 if left and last_place.get(lang, -1) <= 1000 * size[lang] // left[0].rarest}
        share *= 4
    if done is None:
        return docs.sparkSession.createDataFrame(
            [], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return done.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of the documents table."""
    shared_dir(spark)
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
