"""Phrases, licenses and repaired conversations against brute force, on small rows with odd ones.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import heapq
import pathlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetpulse.llm import conversations, licenses, phrases

DRAW = np.random.default_rng(11)


@pytest.fixture(scope="module", autouse=True)
def shared(spark):
    from streetpulse.session import shared_dir
    shared_dir(spark)


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- phrases

def best_phrases(rows: list[tuple], places: int, least: int) -> list[tuple]:
    counts, total, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", folded(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        parts = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if p[i:j] != p and f[p] >= f[p[i:j]]}
        scored = []
        for p in set(frequent) - parts:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:places])]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    words = ["New", "york", "Çity", "big", "of", "the", "\x01", "a,b", "c."]
    chance = np.array([3, 3, 1, 1, 6, 6, 1, 1, 1]) / 23
    draw = lambda n: " ".join(DRAW.choice(words, n, p=chance))
    rows = [(draw(int(n)), lang) for n in DRAW.integers(0, 60, 40) for lang in ("en", None)]
    rows += [(None, "en"), ("", "fr"), ("new york big apple\tpie \n" * 30, "en"), ("x " * 4_000, "long"), ("one two", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, a int")
    for places, least in ((2_000, 5), (3, 5), (10, 20)):
        found = phrases.collocations(docs, places, least)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == best_phrases(rows, places, least)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_phrases_are_right_when_first_words_are_joined_instead_of_sent(spark, monkeypatch):
    rows = [("red wine and white wine of the old house", "en")] * 6 + [("the old man of the house", "en")] * 3
    monkeypatch.setattr(phrases, "SENT", 1)
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), 50, 3)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 50, 3)


def test_phrases_keep_little_on_disk(spark):
    words = np.array([f"word{k}" for k in range(20)])
    docs = spark.createDataFrame([(" ".join(DRAW.choice(words, 2_000)), "en") for _ in range(100)], "text string, lang string")
    folder = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    assert phrases.collocations(docs).count() > 0
    # 200,000 places of a word, each with six neighbours, in one round
    assert size() - before < 5_000_000


def test_products_past_64_bits_are_exact(spark):
    a, n, l, r = 10 ** 12 + 7, 10 ** 14 + 3, 10 ** 13 + 1, 3 * 10 ** 13 + 11
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.lit(l).alias("l"), F.lit(r).alias("r"))
    assert row.select(phrases._score("r")).first()[0] == 1000 * a * n // (l * r)


# ---------------------------------------------------------------- licenses

def test_license_names_match_brute_force(spark):
    words = ["MIT", "license", "Apache", "general", "public", "of", "é", "İx"]
    texts = [None, "", "-", "mit license", "General-Public (License)", "x " * 50_000 + "Apache License"] \
        + [" ".join(DRAW.choice(words, int(n))) for n in DRAW.integers(1, 80, 60)]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(None, "MIT License"), (0, texts[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    expected = []
    for doc_id, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
        at = [(i, t.label) for t in licenses.NAMES for i in range(len(found)) if found[i:i + len(t.text.split())] == t.text.split()]
        expected.append((doc_id, len(found), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
                         ",".join(sorted({x for _, x in at}))))
    rows = licenses.scan_licenses(docs).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(expected, key=str)
    assert all(r.score == (1.0 if r.labels else 0.0) for r in rows)
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_notices_are_found_with_words_changed_and_not_in_part(spark):
    notice = next(t.text for t in licenses.NOTICES if t.label == "mit").split()
    texts = [" ".join(notice), " ".join(notice[:30] + ["brand", "new"] + notice[30:60] + notice[62:]), " ".join(notice[:40]),
             " ".join(notice[::-1]), "before " + " ".join(notice) + " between " + " ".join(notice)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in licenses.find_licenses(docs, licenses.NOTICES).collect()}
    assert [len(rows[i]) for i in range(5)] == [1, 1, 0, 0, 2]
    assert rows[0][0].similarity == 1 and 0.75 <= rows[1][0].similarity < 1
    size = rows[0][0].end
    assert [(s.start, s.end) for s in rows[4]] == [(1, 1 + size), (2 + size, 2 + 2 * size)]


# ---------------------------------------------------------------- conversations

def cheapest_repair(rows: list[tuple]) -> tuple:
    """Dijkstra over (cost, audit), one edit at a time."""
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "again" if (role, text) in seen else "open" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        to, role = (3, "assistant") if state == 2 else (2, "user")
        heapq.heappush(heap, (cost + 2, audit + "I", i, to, (*out, (role, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if faults[i] in ("", "open"):
                _, said_by, text = rows[i]
                kept = cost + (faults[i] == "open")
                heapq.heappush(heap, (kept + 2, audit + "R", i + 1, to, (*out, (role, text))))
                if said_by[:1] == role[0]:
                    heapq.heappush(heap, (kept, audit + "K", i + 1, to, (*out, (said_by, text))))
                if said_by[:1] == "s" and state == 0:
                    heapq.heappush(heap, (kept, audit + "K", i + 1, 1, (*out, (said_by, text))))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "again", "open")), illegal, cost, audit, out)


@pytest.mark.parametrize("bits", [12, 1])
def test_repairs_match_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    roles, texts = ["user", "assistant", "system", None, "tool", "u"], ["Yes.", "No", " \n", "", "Why? ", None, "ünd!", "Ok."]
    talks = {c: [(int(t) if t else None, roles[r], texts[x]) for t, r, x in zip(
        DRAW.integers(0, 9, n), DRAW.choice(6, n, p=[.4, .3, .1, .05, .05, .1]), DRAW.integers(0, 8, n))]
        for c, n in enumerate(DRAW.integers(1, 12, 150))}
    talks[900] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(700)]
    rows = [(c, *m, 0.5) for c, talk in talks.items() for m in talk] + [(None, 1, "user", "Lost.", 0.5)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost double")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(messages).collect()}
    repaired = collections.defaultdict(list)
    for r in conversations.repaired_messages(messages).orderBy("conv_id", "position").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert set(found) == set(talks)
    for c, talk in talks.items():
        talk = sorted(((t, r or "", x or "") for t, r, x in talk), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        *report, out = cheapest_repair(talk)
        assert found[c] == (*report, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()), talk
        assert repaired[c] == list(out)


def test_no_conversations_give_no_reports(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_reports(none).collect() == [] and conversations.repaired_messages(none).collect() == []
