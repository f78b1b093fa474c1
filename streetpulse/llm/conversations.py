"""Cheapest repair of conversations: an optional system message, then pairs of a user's and an assistant's message.

Each message is kept (K, free), given the role user or assistant (R, cost 2) or deleted (D, cost 3); empty messages of a
user or an assistant can be inserted (I, cost 2). Blank messages and repeated ones must be deleted; a message without an
end mark costs 1 more if it stays. Roles count by their first letter. The letters of the edits in order are the audit;
of all cheapest audits the least in ASCII order is taken.

1. Messages are ordered and cut into blocks of up to 2**BLOCK_BITS messages, so that no task needs a whole conversation.
2. A block's costs between the four states in which it can begin and end (nothing yet, or after a system, a user's or
   an assistant's message) form a small matrix. Running through these matrices from the last block to the first gives
   the cost that lies ahead of each block.
3. With it, a dynamic program marks the edits on cheapest paths. Pointers are doubled: after k rounds each state knows
   where its least path stands 2**k edits on, and its rank among all states by the letters of those edits. States of
   equal rank have the same audit, which is spelled once, along the doubled pointers.
4. The edits are applied in one pass over the ordered messages, which holds a batch of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.session import scratch_path

BLOCK_BITS = 12
REROLE, DELETE, INSERT, OPEN_END = 2, 3, 2, 1

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
LETTERS = "DIKR"
#: Codes of messages: four times the role (as the state that follows it; 0 for any other) plus the fault.
BLANK, REPEATED, TRUNCATED = 1, 2, 3
_FAR = 1 << 40
_AT_END = np.array([0, 2 * INSERT, INSERT, 0])
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_WHITE = " \t\n\x0b\f\r"


def _arcs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of D, K and R for each code, from each state, and the state that follows."""
    role, fault = codes >> 2, codes & 3
    stays = np.where((fault == BLANK) | (fault == REPEATED), _FAR, np.where(fault == TRUNCATED, OPEN_END, 0))
    to = np.array([USER, USER, ASSISTANT, USER])
    cost = np.full((len(codes), 4, 3), _FAR)
    cost[:, :, 0] = DELETE
    cost[:, :, 1] = np.where(role[:, None] == to, stays[:, None], _FAR)
    cost[:, :, 2] = REROLE + stays[:, None]
    follow = np.empty((len(codes), 4, 3), dtype=np.int64)
    follow[:, :, 0], follow[:, :, 1:] = np.arange(4), to[:, None]
    first = role == SYSTEM
    cost[first, NOTHING, 1], follow[first, NOTHING, 1] = stays[first], SYSTEM
    return np.minimum(cost, _FAR), follow


def _ahead(codes: np.ndarray, first: np.ndarray, at_end: np.ndarray) -> np.ndarray:
    """Lowest cost from each state before each message, and after the last one, of many blocks to their ends.

    Block b has the codes from first[b] to first[b + 1] and ends at the costs at_end[b]; its costs begin at row first[b] + b.
    """
    cost, follow = _arcs(np.arange(16))
    size, end = np.diff(first), first[1:] + np.arange(len(first) - 1)
    ahead = np.empty((len(codes) + len(size), 4), dtype=np.int64)
    ahead[end] = at_end
    longest = np.argsort(-size, kind="stable")
    for back in range(1, size.max(initial=0) + 1):
        longest = longest[:np.searchsorted(-size[longest], -back, "right")]
        code = codes[first[1:][longest] - back]
        after = ahead[end[longest] - back + 1]
        best = (cost[code] + np.take_along_axis(after[:, None, :].repeat(4, 1), follow[code], 2)).min(2)
        user, assistant = best[:, USER].copy(), best[:, ASSISTANT].copy()
        best[:, USER] = np.minimum(user, INSERT + assistant)
        for state in (NOTHING, SYSTEM, ASSISTANT):
            best[:, state] = np.minimum(best[:, state], INSERT + best[:, USER])
        ahead[end[longest] - back] = best
    return ahead


def _least_audits(codes: np.ndarray, first: np.ndarray, ahead: np.ndarray, last: np.ndarray) -> tuple[list, np.ndarray]:
    """The least cheapest audit of each block from each state, and the state in which it ends."""
    blocks = len(first) - 1
    ends = first[1:] + np.arange(blocks)
    before = np.delete(np.arange(len(ahead)), ends)
    cost, follow = _arcs(codes)
    # Heads of the arcs D, I, K, R that lie on a cheapest path; a state is its row of `ahead` times 4 plus its number.
    heads = np.full((len(ahead), 4, 4), -1)
    for letter, arc in ((0, 0), (2, 1), (3, 2)):
        rest = np.take_along_axis(ahead[before + 1], follow[:, :, arc], 1)
        heads[before, :, letter] = np.where((ahead[before] == cost[:, :, arc] + rest) & (cost[:, :, arc] < _FAR),
                                            (before[:, None] + 1) * 4 + follow[:, :, arc], -1)
    inserted = np.array([USER, USER, ASSISTANT, USER])
    here = np.arange(len(ahead))[:, None] * 4 + inserted
    may = np.ones(len(ahead), dtype=bool)
    may[ends[~last]] = False
    heads[:, :, 1] = np.where(may[:, None] & (ahead == INSERT + ahead[:, inserted]), here, -1)

    heads = heads.reshape(-1, 4)
    state = np.arange(len(heads))
    ended = (heads < 0).all(1)
    # The letters of a state's arcs differ, so that the least letter is the first of its least audit.
    letter = np.argmax(heads >= 0, 1)
    jumps, rank = [np.where(ended, state, heads[state, letter])], np.where(ended, 0, letter + 1)
    while not ended[jumps[-1]].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]

    starts = ((first[:-1] + np.arange(blocks))[:, None] * 4 + np.arange(4)).ravel()
    _, one, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    audits = []
    for start in starts[one]:
        path = np.array([start])
        for jump in jumps:
            path = np.concatenate([path, jump[path]])
        audits.append("".join(LETTERS[x] for x in letter[path[~ended[path]]]))
    return [audits[x] for x in same], (jumps[-1][starts] % 4).reshape(-1, 4)


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("codes")
    return lists.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int64)


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's lowest cost from every state to every state."""
    for batch in batches:
        codes, first = _codes(batch)
        to = [_ahead(codes, first, np.where(np.arange(4) == q, 0, _FAR))[first[:-1] + np.arange(batch.num_rows)] for q in range(4)]
        costs = np.stack(to, 2).reshape(-1, 16) if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"),
                                          pa.array(list(costs), pa.list_(pa.int64()))], ["conv_id", "block", "costs"])


def _costs_ahead(blocks: pa.Table) -> pa.Table:
    """What lies ahead of each block of one conversation but the last, from each state in which the block ends."""
    blocks = blocks.sort_by("block")
    ahead, out = _AT_END, []
    for costs in reversed(blocks["costs"].to_pylist()[1:]):
        ahead = np.minimum((np.array(costs).reshape(4, 4) + ahead).min(1), _FAR)
        out.append(ahead)
    return pa.table({"conv_id": blocks["conv_id"][:-1], "block": blocks["block"][:-1],
                     "ahead": pa.array(out[::-1], pa.list_(pa.int64()))})


def _block_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        codes, first = _codes(batch)
        given = batch.column("ahead").to_pylist()
        last = np.array([x is None for x in given])
        ahead = _ahead(codes, first, np.array([_AT_END if x is None else x for x in given]))
        audits, ends = _least_audits(codes, first, ahead, last)
        cost = ahead[first[:-1] + np.arange(batch.num_rows), NOTHING]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("conv_id", "block", "place", "codes")]
            + [pa.array([audits[i:i + 4] for i in range(0, len(audits), 4)]), pa.array(list(ends), pa.list_(pa.int64())), pa.array(cost)],
            ["conv_id", "block", "place", "codes", "audits", "ends", "cost"])


def _entered(blocks: pa.Table) -> pa.Table:
    """The state in which the least path enters each block of one conversation."""
    blocks = blocks.sort_by("block")
    state, states = NOTHING, []
    for ends in blocks["ends"].to_pylist():
        states.append(state)
        state = ends[state]
    return pa.table({"conv_id": blocks["conv_id"], "block": blocks["block"], "state": pa.array(states, pa.int64())})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str, str, int]]:
    """(message, letter, role after the edit, code) for each edit, from messages in order with each block's audit before them.

    An inserted message has no text; the message given with it is the block's row.
    """
    audit, codes, block, conv_id, state = iter(""), iter(()), None, None, NOTHING

    def step(row: dict, letter: str, code: int) -> tuple[dict, str, str, int]:
        nonlocal state
        if letter == "D":
            return row, letter, row["role"], code
        kept = letter == "K"
        state = SYSTEM if kept and code >> 2 == SYSTEM else ASSISTANT if state == USER else USER
        return row, letter, row["role"] if kept else _ROLES[state], code

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                for letter in audit:
                    yield step(block, letter, 0)
                if row["conv_id"] != conv_id:
                    conv_id, state = row["conv_id"], NOTHING
                audit, codes, block = iter(row["audit"]), iter(row["codes"]), row
                continue
            while (letter := next(audit)) == "I":
                yield step(block, letter, 0)
            yield step(row, letter, next(codes))
    for letter in audit:
        yield step(block, letter, 0)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    rows, conv_id, position = [], None, 0
    for message, letter, role, _ in _edits(batches):
        position = position + 1 if message["conv_id"] == conv_id else 0
        conv_id = message["conv_id"]
        if letter == "D":
            position -= 1
            continue
        rows.append({"conv_id": conv_id, "position": position, "role": role, "text": "" if letter == "I" else message["text"], "edit": letter})
        if len(rows) == 1_000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation."""
    def finished() -> pa.RecordBatch:
        turns = 0 if low is None else high - low + 1 - distinct
        return pa.RecordBatch.from_pylist([{"conv_id": conv_id, "gaps": turns, "blank": faults[BLANK], "duplicate": faults[REPEATED],
                                            "truncated": faults[TRUNCATED], "illegal": illegal, "cost": cost, "audit": "".join(letters),
                                            "repaired_sha256": digest.hexdigest()}], schema=_REPORT)

    conv_id = None
    for message, letter, role, code in _edits(batches):
        if message["conv_id"] != conv_id:
            if conv_id is not None:
                yield finished()
            conv_id, cost, letters, faults, illegal, before = message["conv_id"], 0, [], [0] * 4, 0, None
            low = high = None
            distinct, digest, empty = 0, hashlib.sha256(), True
        letters.append(letter)
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
        if letter != "I":
            faults[code & 3] += 1
            cost += OPEN_END * (letter != "D" and code & 3 == TRUNCATED)
            illegal += before is not None and before + message["role"][:1] not in ("su", "ua", "au")
            before = message["role"][:1]
            if message["turn"] is not None and message["turn"] != high:
                low, high, distinct = message["turn"] if low is None else low, message["turn"], distinct + 1
        if letter != "D":
            text = "" if letter == "I" else message["text"]
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    if conv_id is not None:
        yield finished()


def _audited(messages: DataFrame) -> DataFrame:
    """All messages in order with their texts, and before each block a row with its audit; one task has a conversation's rows."""
    spark = messages.sparkSession
    path = scratch_path(spark, "conversations")
    texts = messages.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The beginning of the text orders messages of one turn; range bounds would otherwise hold whole texts.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()) \
        .write.parquet(f"{path}/messages")
    texts = spark.read.parquet(f"{path}/messages")

    said = F.rtrim("text", F.lit(_WHITE))
    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    initial = F.coalesce(*[F.when(F.col("role").startswith(x), n) for x, n in state.items()], F.lit(0))
    fault = F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    rows = texts.select("conv_id", "place", initial.alias("initial"), fault.alias("fault"),
                        F.xxhash64("role", "text").alias("said")).checkpoint(eager=True)
    again = rows.where(F.col("fault") != BLANK).groupBy("conv_id", "said").agg(F.min("place").alias("once"), F.count("*").alias("n")) \
        .where("n > 1").select("conv_id", "said", "once")
    fault = F.when(F.col("place") > F.col("once"), REPEATED).otherwise(F.col("fault"))
    blocks = rows.join(again, ["conv_id", "said"], "left") \
        .select("conv_id", "place", F.shiftright("place", BLOCK_BITS).alias("block"), (4 * F.col("initial") + fault).alias("code")) \
        .groupBy("conv_id", "block").agg(F.min("place").alias("place"), F.sort_array(F.collect_list(F.struct("place", "code"))).alias("c")) \
        .select("conv_id", "block", "place", F.col("c.code").alias("codes")).checkpoint(eager=True)

    cut = blocks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    ahead = blocks.join(cut, "conv_id", "left_semi").mapInArrow(_block_costs, "conv_id long, block long, costs array<long>") \
        .groupBy("conv_id").applyInArrow(_costs_ahead, "conv_id long, block long, ahead array<long>")
    audits = blocks.join(ahead, ["conv_id", "block"], "left").mapInArrow(
        _block_audits, "conv_id long, block long, place long, codes array<int>, audits array<string>, ends array<long>, cost long") \
        .checkpoint(eager=True)
    entered = audits.join(cut, "conv_id", "left_semi").select("conv_id", "block", "ends") \
        .groupBy("conv_id").applyInArrow(_entered, "conv_id long, block long, state long")
    audits = audits.join(entered, ["conv_id", "block"], "left").select(
        "conv_id", "place", "codes", F.get("audits", F.coalesce("state", F.lit(NOTHING)).cast("int")).alias("audit"))
    return texts.unionByName(audits, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "place", F.col("audit").isNull())


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and edit (K, R or I).

    `messages` has conv_id and turn (whole numbers), role and text. Messages of one turn are ordered by role and text,
    those without a turn come first. Null roles and texts are empty; rows without a conv_id are left out; repeated rows
    are repeated messages; other columns are ignored.
    """
    return _audited(messages).mapInArrow(_repaired, "conv_id long, position long, role string, text string, edit string")


def repair_reports(messages: DataFrame) -> DataFrame:
    """One row for each conversation of `messages` (as for `repaired_messages`): its faults, audit, cost and a digest.

    gaps counts the turns missing between the first and the last; blank, duplicate and truncated count messages by
    their first fault, illegal the neighbours whose roles cannot follow each other. repaired_sha256 is that of the
    repaired messages as `role:text`, joined by line breaks.
    """
    return _audited(messages).mapInArrow(_reports, ", ".join(
        f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in _REPORT))
