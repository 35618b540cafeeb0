"""Repair of conversations against a search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from toonlake.llm import conversations as conv

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, edit string, first long"


def _cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost, then least audit, over all edits; a turn is its role's initial and 0 (sound), 1 (truncated) or 2 (must go)."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, at = heapq.heappop(heap)
        if i == len(turns) and at in ("", "a"):
            return cost, audit
        if (i, at) in seen:
            continue
        seen.add((i, at))
        due = NEXT[at]
        heapq.heappush(heap, (cost + 2, audit + "I", i, due))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, at))
            if fault < 2:
                heapq.heappush(heap, (cost + 2 + fault, audit + "R", i + 1, due))
                if role == due or (role == "s" and not at):
                    heapq.heappush(heap, (cost + fault, audit + "K", i + 1, role))


def _symbols(turns: list[tuple[str, int]]) -> str:
    return "".join(chr(65 + 3 * "xsua".index(role) + fault) for role, fault in turns)


def test_edits_equal_a_search_over_all_edits():
    rng = random.Random(8)
    for n in range(1500):
        turns = [(rng.choice("xssuuuaaa"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randint(0, 9))]
        if n % 3 == 0:
            turns = [t for t in turns for _ in range(rng.choice([1, 2, 40]))]
        edits = conv.cheapest_edits(_symbols(turns))
        assert (edits.cost, edits.audit) == _cheapest(turns)
        assert len(edits.roles) == len(edits.audit)


def test_long_runs_are_advanced_by_powers_and_unrolled_in_halves():
    turns = [("u", 0)] * 700 + [("a", 1)] * 300
    edits = conv.cheapest_edits(_symbols(turns))
    assert (edits.cost, edits.audit) == _cheapest(turns)


def _report(spark, rows: list[tuple]) -> dict:
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in conv.repair_report(table).collect()}


def _sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_digests_of_worked_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),  # sound
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "Three"),  # a gap, a missing answer, cut off
        (3, 0, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", " \t\n"), (3, 3, None, "Who?"),
        (4, None, None, None), (4, None, "user", ""),  # nothing is left
        (None, 1, "user", "Lost."),
    ]
    found = _report(spark, rows)
    assert set(found) == {1, 2, 3, 4}
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", _sha("system:Be brief.", "user:Why?", "assistant:Because."))
    assert tuple(found[2])[1:-1] == (2, 0, 0, 1, 1, 3, "KIKK")
    assert found[2].repaired_sha256 == _sha("user:One.", "assistant:", "user:Two.", "assistant:Three")
    assert tuple(found[3])[1:] == (0, 1, 1, 0, 2, 8, "KDDR", _sha("user:Same.", "assistant:Who?"))
    assert tuple(found[4])[1:] == (0, 2, 0, 0, 1, 6, "DD", _sha())
    assert _report(spark, rows[:1])[1].audit and not conv.repair_report(spark.createDataFrame([], SCHEMA)).collect()


def test_a_conversation_over_many_pieces_is_repaired_as_one(spark, monkeypatch):
    rng = random.Random(5)
    turns = [(9, i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "", f"No {i}.", f"Hm {i}"])) for i in range(400)]
    rows = [*turns, (8, 1, "assistant", "Alone.")]
    whole = _report(spark, rows)
    monkeypatch.setattr(conv, "CHUNK_BITS", 3)
    assert _report(spark, rows) == whole
    seen, symbols = set(), []
    for _, _, role, text in turns:
        symbols.append((role[0], 2 if not text or (role, text) in seen else int(text[-1] != ".")))
        seen.add((role, text))
    assert (whole[9].cost, whole[9].audit) == _cheapest(symbols)
