"""Street-name similarity against a plain dynamic program; all names are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from streetpulse.functions.names import name_score


def common(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        row, last = [0], row
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def ratio(a: str, b: str) -> int:
    return round(200 * common(a, b) / (len(a) + len(b))) if a or b else 0


def score(surveyed: str | None, street: str | None) -> int:
    one, two = (set(re.sub(r"[\W_]", " ", (x or "").lower()).split()) for x in (surveyed, street))
    if not two:
        return 0
    shared, *longer = (" ".join(sorted(x)) for x in (one & two, one - two, two - one))
    one, two = (f"{shared} {x}".strip() for x in longer)
    return max(ratio(shared, one), ratio(shared, two), ratio(one, two))


def test_scores_match_a_plain_comparison_of_names(spark):
    draw = random.Random(4)
    name = lambda: "".join(draw.choices("abcde é-Ç1 ", k=draw.choice([0, 1, 5, 20, 61, 62, 63, 125, 200])))
    rows = [(name(), name(), draw.choice([None, name()])) for _ in range(150)]
    rows += [(None, "a", None), ("a", None, None), ("", "", ""), ("KERKSTR.", "Kerkstraat", "Kerkstraat"), ("b a", "A-B", "x")]
    found = spark.createDataFrame(rows, "a string, b string, c string").select(name_score(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [max(score(a, b), score(a, c)) for a, b, c in rows]
