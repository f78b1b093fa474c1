"""Street-name similarity: a token-set ratio on the longest common subsequence, as column expressions.

Names are normalised (lower case, every character that is not a letter or a
digit becomes a space) and split into tokens. With I the sorted shared tokens
and A, B the sorted rest of each side, the candidates are I, I + A and I + B;
the score is the best ratio 2 * LCS / (len x + len y) among their pairs, 0-100.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of one word of the bit vectors below; a sum of two such words and a carry fits 64 bits.
WORD = 62
ONES = (1 << WORD) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def tokens(name: Column) -> Column:
    """Distinct tokens of a name, sorted; none for null."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]", " "), " ")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two texts.

    One bit stands for each character of b. A bit that turns to 0 marks a place where the common subsequence grows,
    and each character of a updates all bits with one addition.
    """
    chars = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x + y)

    def step(bits: Column, blocks: Column, c: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("bits"))

        def add(acc: Column, block: Column, v: Column) -> Column:
            same = total(F.transform(block, lambda x, i: F.when(x == c, bit(i)).otherwise(F.lit(0).cast("long"))))
            return _let(F.struct(v.alias("v"), same.alias("m")), lambda s: _let(
                s["v"] + s["v"].bitwiseAND(s["m"]) + acc["carry"], lambda grown: F.struct(
                    F.shiftright(grown, WORD).alias("carry"), F.concat(acc["bits"], F.array(grown.bitwiseAND(F.lit(ONES)).bitwiseOR(
                        s["v"].bitwiseAND(F.bitwise_not(s["m"]))))).alias("bits"))))
        return F.aggregate(F.arrays_zip(blocks.alias("block"), bits.alias("v")), start,
                           lambda acc, z: add(acc, z["block"], z["v"]))["bits"]

    split = _let(chars(b), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / WORD).cast("int")), lambda k: F.slice(all_, k * WORD + 1, WORD)))
    return _let(split, lambda blocks: total(F.transform(
        F.aggregate(chars(a), F.transform(blocks, lambda _: F.lit(ONES)), lambda bits, c: step(bits, blocks, c)),
        lambda v: (WORD - F.bit_count(v)).cast("long")))).cast("int")


def token_set_ratio(surveyed: Column, street: Column) -> Column:
    """Score of a surveyed name against one street name; 0 for a null or empty street name."""
    join = lambda words: F.array_join(words, " ")

    def score(s: Column) -> Column:
        shared, a, b = (F.length(s[x]) for x in ("shared", "a", "b"))
        gap = F.when((shared > 0), 1).otherwise(0)
        one, two = shared + F.when(a > 0, gap + a).otherwise(0), shared + F.when(b > 0, gap + b).otherwise(0)
        # The shared tokens begin both longer candidates, so only what follows them has to be compared.
        common = shared + F.when((a > 0) & (b > 0), gap + lcs_length(s["a"], s["b"])).otherwise(0)
        ratio = lambda same, x, y: F.when(x + y > 0, F.bround(200 * same / (x + y))).otherwise(0.0)
        return F.greatest(ratio(shared, shared, one), ratio(shared, shared, two), ratio(common, one, two)).cast("int")

    pair = F.struct(tokens(surveyed).alias("x"), tokens(street).alias("y"))
    parts = _let(pair, lambda p: F.struct(
        join(F.array_intersect(p["x"], p["y"])).alias("shared"), join(F.array_except(p["x"], p["y"])).alias("a"),
        join(F.array_except(p["y"], p["x"])).alias("b")))
    return _let(parts, lambda s: F.when((s["shared"] == "") & (s["b"] == ""), 0).otherwise(score(s)))


def name_score(surveyed: Column, left: Column, right: Column) -> Column:
    """Best token-set ratio of the surveyed name against the left and right street names, which are often the same."""
    return F.array_max(F.transform(F.array_distinct(F.array(left, right)), lambda street: token_set_ratio(surveyed, street)))
