"""Repair of conversations: the cheapest edits that restore alternating turns, with an audit of each edit."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toonlake.session import stored

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
# Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns that stand side by side in the order of all turns and are read as one string of symbols: 2^10.
CHUNK_BITS = 10

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 60
# The turn that is due next is an assistant's after a user's, else a user's.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
# Cost of the insertions that end a conversation: it is empty, or ends with an assistant turn.
_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


class Edits(NamedTuple):
    """Edits of one conversation in order: their initials, the role each leaves, and what they cost."""

    audit: str
    roles: str
    cost: int


def mark_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, with what is wrong with each: adds ``position``, ``initial`` and ``fault``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and rows without
    ``conv_id`` left out. A conversation's turns are ordered by ``turn``, null first, then ``role`` and
    ``text``. A null role is read as a space and a null text as empty. The first that applies is the
    fault: ``blank`` (white space only), ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (the last character, white space aside, ends no sentence).

    Turns are dealt out by ranges of their order, so a conversation of any length is spread over tasks.
    """
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"last": F.substring(trimmed, -1, 1), "initial": F.substring("role", 1, 1)})
    blank = F.col("last") == ""
    # Blank turns are no duplicates: the turn number keeps those of one conversation from meeting in one task.
    same = Window.partitionBy("conv_id", "role", "text", F.when(blank, F.col("turn"))).orderBy("turn")
    fault = (
        F.when(blank, "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(*SENTENCE_ENDS), "truncated")
    )
    marked = turns.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).drop("copy", "last")
    ordered = marked.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ordered.withColumn("position", F.monotonically_increasing_id()), "marked-turns")


def plan_edits(marked: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, in pieces: ``conv_id``, ``first``, ``audit``, ``roles``, ``cost``, ``illegal``.

    Turns may be kept, given the role that is due (rerole), or deleted, which blank and duplicate
    ones must be; empty turns may be inserted. What results has an optional system turn, then user and assistant turns by
    turns, or nothing at all. Of the cheapest sequences of edits the one whose ``audit``, the edits'
    initials in order, comes first is taken.

    A piece covers the turns from position ``first`` on. ``roles`` holds the initial of the role that each edit sets,
    or a hyphen. The first piece of a conversation has its ``cost`` and its number of ``illegal``
    neighbours, those other than system-user, user-assistant and assistant-user; others have zeros.

    A task reads one character for each turn, never its text; a conversation's characters are no more than its audit.
    """
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.col("initial")), F.lit(0))
    state = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNull(), 0).otherwise(2)
    symbol = F.char(F.lit(ord("A")) + 3 * role + state)
    chunks = (
        marked.groupBy("conv_id", F.shiftright("position", CHUNK_BITS).alias("chunk"))
        .agg(F.min("position").alias("first"), F.sort_array(F.collect_list(F.struct("position", symbol.alias("s")))).alias("t"))
        .select("conv_id", "first", F.array_join("t.s", "").alias("symbols"))
    )
    return (
        chunks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first")
        .mapInArrow(_plan, "conv_id long, first long, audit string, roles string, cost long, illegal long")
    )


def apply_edits(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``first`` and ``step`` (which order them), ``edit``, ``role`` and ``text``."""
    done = edits.select("conv_id", "first", "audit", "roles", F.posexplode(F.split("audit", "")).alias("step", "edit"))
    before = F.expr("substring(audit, 1, step)")
    done = done.where("edit in ('K', 'R', 'I')").select(
        "conv_id", "first", "step", "edit",
        F.when(F.expr("substring(roles, step + 1, 1)") == "u", "user").otherwise("assistant").alias("due"),
        # Every edit but an insertion uses up one turn.
        F.when(F.col("edit") != "I", F.col("first") + F.length(F.translate(before, "I", ""))).alias("position"),
    )
    kept = done.where("edit <> 'I'").join(marked.select("position", "role", "text"), "position")
    kept = kept.withColumn("role", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due")))
    columns = ["conv_id", "first", "step", "edit", "role", "text"]
    added = done.where("edit = 'I'").withColumns({"role": F.col("due"), "text": F.lit("")})
    return kept.select(columns).unionByName(added.select(columns))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and how it was repaired.

    Takes the columns of :func:`mark_turns`. Returns ``conv_id``, ``gaps`` (turn numbers missing
    between the least and the largest), the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, those of ``illegal`` neighbours, the ``cost`` and ``audit`` of the edits, and
    ``repaired_sha256``, the digest of the repaired conversation's lines ``role:text``. An empty
    table gives no rows.
    """
    marked = mark_turns(turns)
    edits = stored(plan_edits(marked), "edits")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults)
    pieces = F.sort_array(F.collect_list(F.struct("first", "audit")))
    plans = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(pieces["audit"], "").alias("audit")
    )
    lines = apply_edits(marked, edits).select("conv_id", "first", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first", "step")
        .mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        counts.join(plans, "conv_id")
        .join(digests, "conv_id", "left")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
    )


@lru_cache(maxsize=None)
def _step(symbol: str) -> tuple[Costs, ...]:
    """Costs of getting from each state to each other by one turn, with any insertions before it."""
    role, state = divmod(ord(symbol) - ord("A"), 3)
    moves = [[_NEVER] * 4 for _ in range(4)]
    for start in range(4):
        at, added = start, 0
        for _ in range(4):
            options = [(at, DELETE)]
            if state != 2:
                options.append((_NEXT[at], REROLE + TRUNCATED * state))
                if role == _NEXT[at] or (role == _SYSTEM and at == _NOTHING):
                    options.append((role, TRUNCATED * state))
            for end, cost in options:
                moves[start][end] = min(moves[start][end], added + cost)
            at, added = _NEXT[at], added + INSERT
    return tuple(map(tuple, moves))


@lru_cache(maxsize=None)
def _doubled(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """The same for a run of 2^doublings equal turns: the min-plus square of the power before."""
    if not doublings:
        return _step(symbol)
    half = _doubled(symbol, doublings - 1)
    return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)


def _advance(symbol: str, count: int, after: Costs) -> Costs:
    """Least costs from each state before ``count`` equal turns to the end, given those behind them."""
    for bit in range(count.bit_length()):
        if count >> bit & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in _doubled(symbol, bit))
    return after


def _unroll(symbol: str, count: int, after: Costs, at: int, out: list[str]) -> int:
    """Append the edits of a run, two characters each (initial and role), and return the state behind it."""
    if count > 64:
        first = count // 2
        at = _unroll(symbol, first, _advance(symbol, count - first, after), at, out)
        return _unroll(symbol, count - first, after, at, out)
    costs = [after]
    for _ in range(count):
        costs.append(_advance(symbol, 1, costs[-1]))
    role, state = divmod(ord(symbol) - ord("A"), 3)
    for done in range(count):
        here, there = costs[count - done], costs[count - done - 1]
        while here[at] != DELETE + there[at]:
            due = _NEXT[at]
            if here[at] == INSERT + here[due]:
                out.append("I" + "-sua"[due])
                at = due
                continue
            kept = role if role == due or (role == _SYSTEM and at == _NOTHING) else None
            if kept and here[at] == TRUNCATED * state + there[kept]:
                out.append("K-")
                at = kept
            else:
                out.append("R" + "-sua"[due])
                at = due
            break
        else:
            out.append("D-")
    return at


@lru_cache(maxsize=1 << 16)
def _cached_edits(symbols: str) -> Edits:
    return cheapest_edits(symbols)


def cheapest_edits(symbols: str) -> Edits:
    """Edits of a conversation given by one symbol per turn: 'A' + 3 * role (other, s, u, a) + fault (no, truncated, must go)."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    after = [_END]
    for symbol, count in reversed(runs):
        after.append(_advance(symbol, count, after[-1]))
    cost = after.pop()[_NOTHING]
    at, out = _NOTHING, []
    for symbol, count in runs:
        at = _unroll(symbol, count, after.pop(), at, out)
    while _END[at]:
        at = _NEXT[at]
        out.append("I" + "-sua"[at])
    both = "".join(out)
    return Edits(both[::2], both[1::2], cost)


def _illegal(symbols: str) -> int:
    roles = (np.frombuffer(symbols.encode(), np.uint8) - ord("A")) // 3
    pairs = roles[:-1] * 4 + roles[1:]
    return int((~np.isin(pairs, [4 * _SYSTEM + _USER, 4 * _USER + _ASSISTANT, 4 * _ASSISTANT + _USER])).sum())


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation, whose pieces come one after another, cut where its pieces of symbols end."""
    names = ["conv_id", "first", "audit", "roles", "cost", "illegal"]
    rows = (row for b in batches for row in zip(*(b.column(n).to_pylist() for n in ("conv_id", "first", "symbols"))))
    out: list[tuple] = []
    for conv_id, pieces in groupby(rows, key=lambda row: row[0]):
        pieces = [p[1:] for p in pieces]
        symbols = "".join(p[1] for p in pieces)
        edits = _cached_edits(symbols) if len(symbols) <= 64 else cheapest_edits(symbols)
        # The edit that uses up the last turn of each piece but the last one ends the piece.
        uses = np.flatnonzero(np.frombuffer(edits.audit.encode(), np.uint8) != ord("I"))
        ends = [0, *(uses[np.cumsum([len(p[1]) for p in pieces[:-1]], dtype=int) - 1] + 1).tolist(), len(edits.audit)]
        for i, (first, _) in enumerate(pieces):
            part = slice(ends[i], ends[i + 1])
            once = (edits.cost, _illegal(symbols)) if i == 0 else (0, 0)
            out.append((conv_id, first, edits.audit[part], edits.roles[part], *once))
        if len(out) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come one after another and are never held together."""
    rows = (row for b in batches for row in zip(b.column("conv_id").to_pylist(), b.column("line")))
    names, ids, digests = ["conv_id", "repaired_sha256"], [], []
    for conv_id, lines in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(next(lines)[1].as_py().encode())
        for _, line in lines:
            digest.update(b"\n" + line.as_py().encode())
        ids.append(conv_id)
        digests.append(digest.hexdigest())
        if len(ids) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests)], names=names)
            ids, digests = [], []
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests)], names=names)
