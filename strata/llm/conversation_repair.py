"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  The cheapest edits that make a conversation good are
found by dynamic programming over four states: nothing kept yet, and the role of
the last kept turn.

1. Each turn becomes a symbol: the initial of its role, and its first fault.
   Equal turns are counted before they are shuffled, and a turn is a repeat
   unless it is the first with its role and text, which one aggregate tells.
2. Equal symbols that follow each other form a run.  What a symbol does to the
   costs of the four states is a min-plus matrix.  Its powers of two are cached,
   so a run of any length is passed in a few steps, from the last turn to the first.
3. The choices are then unrolled from the first turn to the last, which gives
   the audit: one letter per edit.
4. The texts are read beside their audit, and the repaired turns leave in order.

Turns are ordered by their number, null first, then by role and text (of the
text, its first 100 characters and its digest).  A null role or text is empty.
A conversation's audit is one value and is made in one task, which holds a few
bytes per turn; texts pass through tasks in batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
#: Costs of the states, and the state that the next user or assistant turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: After the last turn, a missing user or assistant turn is inserted.
AFTER_LAST = (0, 2 * INSERT, INSERT, 0)
FAULTS = ("blank", "duplicate", "truncated")
#: Runs are unrolled in pieces of at most two to this power.
PIECE = 10

Costs = tuple[float, float, float, float]


def _kept(initial: str, state: int) -> int | None:
    """The state after keeping a turn as it is, if that is allowed."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


def _edits(symbol: tuple[str, str], state: int) -> Iterator[tuple[str, int, int, bool]]:
    """(letter, cost, next state, whether the turn is done) in the order of the letters."""
    initial, fault = symbol
    yield "D", DELETE, state, True
    yield "I", INSERT, NEXT[state], False
    if fault not in ("blank", "duplicate"):
        left = CUT if fault == "truncated" else 0
        if (kept := _kept(initial, state)) is not None:
            yield "K", left, kept, True
        yield "R", REROLE + left, NEXT[state], True


@lru_cache(None)
def _power(symbol: tuple[str, str], k: int) -> tuple[Costs, ...]:
    """Cheapest ways from state to state over 2**k turns of this symbol."""
    states = range(4)
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in states) for j in states) for i in states)
    cost = [[float("inf")] * 4 for _ in states]
    for start in states:
        state, spent = start, 0
        for _ in states:  # more inserted turns only lead to the same states again
            for letter, price, following, done in _edits(symbol, state):
                if done:
                    cost[start][following] = min(cost[start][following], spent + price)
            state, spent = NEXT[state], spent + INSERT
    return tuple(map(tuple, cost))


@lru_cache(1 << 12)
def _before(symbol: tuple[str, str], k: int, after: Costs) -> tuple[Costs, float]:
    """Costs before 2**k turns, less their minimum, and that minimum."""
    costs = [min(way + rest for way, rest in zip(ways, after)) for ways in _power(symbol, k)]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(1 << 12)
def _unroll(symbol: tuple[str, str], k: int, state: int, after: Costs) -> tuple[str, int]:
    """The letters for 2**k turns from a state on, and the state they lead to."""
    if k:
        first, state = _unroll(symbol, k - 1, state, _before(symbol, k - 1, after)[0])
        second, state = _unroll(symbol, k - 1, state, after)
        return first + second, state
    before, least = _before(symbol, 0, after)
    letters, done = "", False
    while not done:
        for letter, price, following, done in _edits(symbol, state):
            if price + (after[following] if done else before[following] + least) == before[state] + least:
                letters, state = letters + letter, following
                break
    return letters, state


def cheapest_edits(runs: Iterable[tuple[tuple[str, str], int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for runs of (symbol, length); of equal ones, the first by letters."""
    pieces = []
    for symbol, length in runs:
        pieces += [(symbol, PIECE)] * (length >> PIECE)
        pieces += [(symbol, k) for k in range(PIECE) if length >> k & 1]
    costs, total = AFTER_LAST, 0
    following = []
    for symbol, k in reversed(pieces):
        following.append(costs)
        costs, least = _before(symbol, k, costs)
        total += least
    total += costs[START]
    state, letters = START, []
    for (symbol, k), after in zip(pieces, reversed(following)):
        piece, state = _unroll(symbol, k, state, after)
        letters.append(piece)
    return int(total), "".join(letters) + "I" * (AFTER_LAST[state] // INSERT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _table(schema: pa.Schema, rows: Iterable[dict], size: int) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """The turns of a conversation follow each other in one partition."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "opening", "digest")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDIT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audit(conversation: int, rows: Iterator[dict]) -> dict:
        found = dict.fromkeys(_COUNTS, 0)
        runs: list[tuple[tuple[str, str], int]] = []
        lowest = previous = None
        for row in rows:
            if row["turn"] is not None:
                if lowest is None:
                    lowest = row["turn"]
                else:
                    found["gaps"] += max(row["turn"] - previous - 1, 0)
                previous = row["turn"]
            fault = "blank" if row["blank"] else "" if row["is_first"] else "duplicate"
            copies = [(fault or ("truncated" if row["truncated"] else ""), 1), (fault or "duplicate", row["copies"] - 1)]
            for fault, n in copies:
                if n:
                    if fault:
                        found[fault] += n
                    if runs and runs[-1][0][0] + row["initial"] not in ("su", "ua", "au"):
                        found["illegal"] += 1
                    found["illegal"] += n - 1
                    symbol = (row["initial"], fault)
                    if runs and runs[-1][0] == symbol:
                        n += runs.pop()[1]
                    runs.append((symbol, n))
        found["cost"], letters = cheapest_edits(runs)
        return {"conv_id": conversation, **found, "audit": letters}

    found = (audit(conversation, rows) for conversation, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]))
    yield from _table(_AUDIT, found, 256)


def _named(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.left(text, F.lit(100)).alias("opening"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def audits(turns: DataFrame) -> DataFrame:
    """Faults, cost and cheapest edits of every conversation in (conv_id, turn, role, text) rows.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault,
    and ``illegal`` the neighbours that may not follow each other.  ``audit`` has
    a letter per edit: K keeps a turn, R gives it another role, D deletes it, I
    inserts one without text.
    """
    own = ["conv_id", "role", "digest"]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    counted = (
        _named(turns)
        .select(*own, "turn", "opening", (last == "").alias("blank"), (~last.isin(*".!?")).alias("truncated"))
        .groupBy(*own, "turn", "opening", "blank", "truncated")
        .agg(F.count("*").alias("copies"))
    )
    first = counted.groupBy(*own).agg(F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("unnumbered"))
    is_first = F.when(F.col("unnumbered"), F.col("turn").isNull()).otherwise(F.col("turn") == F.col("first"))
    initial = F.left("role", F.lit(1))
    marked = counted.join(first, own).select(*counted.columns, is_first.alias("is_first"), initial.alias("initial"))
    return _in_order(marked).mapInArrow(_audited, f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")


_TURNS = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edit(rows: Iterator[dict]) -> Iterator[dict]:
        conversation, letters, at, state = None, "", 0, START

        def inserted() -> Iterator[dict]:
            nonlocal at, state
            while letters[at : at + 1] == "I":
                at, state = at + 1, NEXT[state]
                yield {"conv_id": conversation, "role": ROLE[state], "text": ""}

        for row in rows:
            if row["audit"] is not None:
                yield from inserted()  # what the conversation before lacks at its end
                conversation, letters, at, state = row["conv_id"], row["audit"], 0, START
                continue
            yield from inserted()
            letter, at = letters[at], at + 1
            if letter == "K":
                state = _kept(row["role"][:1], state)
                yield {"conv_id": conversation, "role": row["role"], "text": row["text"]}
            elif letter == "R":
                state = NEXT[state]
                yield {"conv_id": conversation, "role": ROLE[state], "text": row["text"]}
        yield from inserted()

    yield from _table(_TURNS, edit(_rows(batches)), 256)


def repair(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, role, text) by the audits of these turns.

    The turns of a conversation follow each other in order in one partition.
    """
    letters = audited.select("conv_id", "audit")
    both = _named(turns).unionByName(letters, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    return _in_order(both, "is_turn").select("conv_id", "role", "text", "audit").mapInArrow(
        _edited, "conv_id long, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(conversation: int, rows: Iterator[dict]) -> dict:
        total, between = hashlib.sha256(), ""
        for row in rows:
            total.update(f"{between}{row['role']}:{row['text']}".encode())
            between = "\n"
        return {"conv_id": conversation, "repaired_sha256": total.hexdigest()}

    found = (digest(conversation, rows) for conversation, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]))
    yield from _table(pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]), found, 256)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every id in ``conversations``, its audit and a digest of its repaired turns.

    The digest is over ``role:text`` of each turn, with line breaks between.
    A conversation without turns needs no edits.
    """
    audited = stored(audits(turns), "audits")
    digests = repair(turns, audited).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    return every.join(audited, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
