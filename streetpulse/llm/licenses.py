"""License names and license notices in whole texts, found by votes for the offset at which a template lies.

Words are runs of letters, digits and non-ASCII characters, without regard to case.

1. All runs of `gram` words of a text are joined to the places at which they stand in the templates.
2. Every match votes for its diagonal: the text position minus the template position. A template that is quoted word
   for word gets all its votes on one diagonal; each word added or left out moves the rest to a neighbouring one, so
   diagonals at most `drift` apart are merged.
3. A span is reported if at least `share` of the template's words stand in it, in runs of `gram` equal words.

Tasks hash the runs of words and pass on, as text, only those whose hash some template has; the join compares the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.llm.words import mix, runs, span_hashes, text_slices
from streetpulse.session import shared_dir


class Template(NamedTuple):
    label: str
    text: str
    gram: int = 5
    drift: int = 10
    share: float = 0.75


def phrase(label: str, text: str) -> Template:
    """A template that counts only word for word."""
    return Template(label, text, gram=2, drift=0, share=1.0)


#: Names whose every mention is counted.
NAMES = [phrase("mit", "mit license"), phrase("apache", "apache license"), phrase("gpl", "general public license")]

#: Short forms, and the notices that stand at the head of licensed files, in their published wording.
NOTICES = [
    phrase("cc-by", "cc by 4 0"), phrase("cc-by-nc", "cc by nc"), phrase("cc-by-nd", "cc by nd"), phrase("cc-by-sa", "cc by sa"),
    Template("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    Template("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    Template("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    Template("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]

_SPAN = "array<struct<template:int,start:long,end:long,similarity:double>>"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _grams(template: Template) -> list[str]:
    """The template's runs of `gram` words, joined by spaces."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.text.lower())
    return [" ".join(words[i:i + template.gram]) for i in range(len(words) - template.gram + 1)]


def _rolling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of k words."""
    words = span_hashes(data, starts, ends)
    n = max(len(words) - k + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j:j + n]
    return mix(total)


def _matches(batches: Iterator[pa.RecordBatch], known: dict[int, list[str]]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words, and those of its runs of words that some template has as well."""
    tables = {}
    for k, grams in known.items():
        data = np.frombuffer(" ".join(grams).encode(), dtype=np.uint8)
        hashes = _rolling(data, *runs(_IN_WORD[data], np.array([0, len(data)])), k)[::k]
        # Few runs of a text pass the test of the upper 16 bits.
        upper = np.zeros(1 << 16, dtype=bool)
        upper[hashes >> np.uint64(48)] = True
        tables[k] = upper, hashes
    for rows, data, bounds in text_slices(batches):
        data = _FOLDED[data]
        starts, ends = runs(_IN_WORD[data], bounds)
        first = np.searchsorted(starts, bounds)
        text = np.repeat(np.arange(rows.num_rows), np.diff(first))
        found: list[list] = [[] for _ in range(rows.num_rows)]
        for k, (upper, hashes) in tables.items():
            rolling = _rolling(data, starts, ends, k)
            at = np.flatnonzero(upper[rolling >> np.uint64(48)])
            at = at[np.isin(rolling[at], hashes)]
            for i in at[text[at] == text[at + k - 1]]:
                words = [data[starts[j]:ends[j]].tobytes().decode() for j in range(i, i + k)]
                found[text[i]].append({"at": i - first[text[i]], "gram": " ".join(words)})
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(first)),
             pa.array(found, pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.string())])))], ["doc_id", "n_words", "grams"])


def find_licenses(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """`doc_id`, `n_words` and `spans` of every row of `docs`; spans are (template, start, end, similarity) in words.

    `template` is a place in `templates`, each of at least its `gram` words. A null text is empty. Every row gets its
    own result, rows with equal or null ids as well. Columns other than doc_id and text are ignored.
    """
    grams = [_grams(t) for t in templates]
    places = docs.sparkSession.createDataFrame(
        [(i, len(found) + t.gram - 1, t.gram, t.drift, t.share, place, gram) for i, (t, found) in enumerate(zip(templates, grams))
         for place, gram in enumerate(found)], "template int, n int, k int, drift int, share double, place int, gram string")
    known = {k: sorted({gram for t, found in zip(templates, grams) if t.gram == k for gram in found}) for k in {t.gram for t in templates}}
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        partial(_matches, known=known), f"doc_id {kind}, n_words long, grams array<struct<at:long,gram:string>>") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)

    template = ["row", "template", "n", "k", "share"]
    votes = rows.select("row", F.inline("grams")).join(F.broadcast(places), "gram") \
        .groupBy(*template, "drift", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    near = F.col("diagonal") - F.lag("diagonal").over(along) <= F.col("drift")
    stands = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("k") - 1))))
    spans = votes.withColumn("new", F.when(near, 0).otherwise(1)).withColumn("part", F.sum("new").over(along)) \
        .groupBy(*template, "part").agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("places") + F.col("k")).alias("end"),
            F.flatten(F.collect_list("places")).alias("places")) \
        .withColumn("similarity", F.size(stands) / F.col("n")).where("similarity >= share") \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("template", "start", "end", "similarity"))).alias("spans"))
    return rows.join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses each text names or quotes, one row per row of `docs`.

    n_words counts the text's words, n_base all mentions of NAMES; first_word and last_word are the first and the last
    word at which one starts, null without any. base_labels and labels list the distinct labels of NAMES, and of those
    and NOTICES, sorted and joined by commas. score is the similarity of the closest template reported, or 0.
    """
    templates = NAMES + NOTICES
    label = lambda span: F.get(F.array(*[F.lit(t.label) for t in templates]), span["template"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, label))), ",")
    base = F.filter("spans", lambda s: s["template"] < len(NAMES))
    starts = F.transform(base, lambda s: s["start"])
    return find_licenses(docs, templates).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in the documents table."""
    shared_dir(spark)
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
