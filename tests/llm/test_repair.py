"""Repairs match an exhaustive search over edit sequences. All conversations are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.errors import SettingsError
from patronage.llm.kernels.edits import EditCosts, EditSolver
from patronage.llm.queries import repair_digests
from patronage.llm.repair import ConversationRepair
from tests.llm.corpora import as_multiset, random_text, turns_table

ROLES = ["user", "assistant"] * 3 + ["system", "tool", "u", "", None]
TEXTS = ["Hi.", "Hi", "Why? \n", "No!\x0b", "Oh.\xa0", "😀", " \t", "", None]


def find_violations(rows) -> list[str | None]:
    def check_turn(pos: int, role: str, text: str) -> str | None:
        if not (non_space_chars := re.findall(r"[^\x20\x09-\x0D]", text)):
            return "blank"
        if (role, text) in rows[:pos]:
            return "duplicate"
        return None if non_space_chars[-1] in ".!?" else "truncated"

    return [check_turn(pos, *row) for pos, row in enumerate(rows)]


def search_cheapest_repair(rows, costs=EditCosts()) -> tuple[int, str, list]:
    """Find the cheapest valid repair by uniform-cost search, breaking ties lexicographically."""
    violations = find_violations(rows)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, pos, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _, _ in turns)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials) in visited:
            continue
        visited.add((pos, initials))
        candidates = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            (role, text), penalty = rows[pos], costs.truncated * (
                violations[pos] == "truncated"
            )
            heapq.heappush(heap, (cost + costs.delete, f"{audit}D", pos + 1, turns))
            if violations[pos] in (None, "truncated"):
                candidates += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                candidates.append(("K", penalty, role, text))
        for edit, edit_cost, *turn in candidates:
            next_turns = [*turns, (*turn, edit)]
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, pos + (edit != "I"), next_turns)
            )


def reference_repair(rows) -> tuple[list, list]:
    """Return the expected report rows and repaired turns."""
    report, repaired = [], []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (n is not None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        turn_numbers = {number for _, number, _, _ in conv_rows} - {None}
        conv_rows = [row[2:] for row in sorted(conv_rows)]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(conv_rows).count, ["blank", "duplicate", "truncated"]
        )
        transitions = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(conv_rows)]
        n_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, turns = search_cheapest_repair(conv_rows)
        lines = "\n".join(f"{role}:{text}" for role, text, _ in turns).encode()
        digest = hashlib.sha256(lines).hexdigest()
        report.append(
            (conv_id, gaps, *violation_counts, n_illegal, cost, audit, digest)
        )
        repaired += [(conv_id, number, *turn) for number, turn in enumerate(turns)]
    return report, repaired


def reference_changes(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (n is not None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        _, audit, turns = search_cheapest_repair(
            messages := [row[2:] for row in conv_rows]
        )
        old_turns = (
            (violation, *row[1:3])
            for violation, row in zip(find_violations(messages), conv_rows)
        )
        new_turns = ((number, role) for number, (role, _, _) in enumerate(turns))
        for edit in audit:
            violation, *before = [None] * 3 if edit == "I" else next(old_turns)
            after = [None] * 2 if edit == "D" else next(new_turns)
            cost = (
                4 if edit == "D" else 3 * (edit != "K") + 3 * (violation == "truncated")
            )
            if cost:
                yield conv_id, edit, violation, *before, *after, cost


def malformed_turns() -> list[tuple]:
    rng = random.Random(0)
    rows = [(-1, 0, "user", random_text(1, 50_000)), (-2, None, None, None)]
    for conv_id, length in [*((n, n % 9 + 1) for n in range(40)), (None, 12), (99, 70)]:
        for _ in range(length):
            text = rng.choice([*TEXTS, *(f"{rng.random()}{end}" for end in ".....!? ")])
            rows.append(
                (conv_id, rng.choice([*range(-3, 60), None]), rng.choice(ROLES), text)
            )
    return rows + rows[:12] + [(100, 1, "user", " ")] * 9


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES[:-1]), st.sampled_from(TEXTS[:-1])), max_size=11
    ),
    st.just(EditCosts())
    | st.builds(EditCosts, *(st.integers(min_cost, 5) for min_cost in (0, 0, 1, 0))),
)
def test_solver_finds_minimum_cost_edits_with_lexicographic_tie_break(rows, costs):
    initials = [role[:1] if role[:1] in [*"sua"] else "?" for role, _ in rows]
    symbols = [
        initial + (violation or "-")[0]
        for initial, violation in zip(initials, find_violations(rows))
    ]
    records = [{"number": None, "role": role, "text": text} for role, text in rows]
    actual = EditSolver(costs).repair(
        {"rows": records, "symbols": symbols, "setting": None}
    )
    assert (actual["cost"], actual["audit"]) == search_cheapest_repair(rows, costs)[:2]


def test_solver_keeps_only_checkpoints_and_one_segment_of_vectors_in_memory():
    solver = EditSolver(EditCosts())
    symbols = ["u-", "at", "a-", "ub"] * 1000
    tracemalloc.start()
    solver.passages(symbols, solver.ending)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * len(symbols)


def test_worked_example(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because"),
    ]
    repair = ConversationRepair(
        turns_table(spark, [(1, 2 * n, *row) for n, row in enumerate(messages)])
    )
    assert repair_digests(repair).first()[:8] == (1, 3, 0, 1, 1, 2, 13, "IKKDR")
    assert repair.changes().collect() == [
        (1, "I", None, None, None, 0, "user", 3),
        (1, "D", "duplicate", 4, "user", None, None, 4),
        (1, "R", "truncated", 6, "user", 3, "assistant", 6),
    ]
    assert sorted(repair.turns().select("turn", "role", "text").collect()) == [
        (0, "user", ""),
        (1, "assistant", "Hello."),
        (2, "user", "Why?"),
        (3, "assistant", "Because"),
    ]


@pytest.mark.parametrize("block_rows", [2048, 6, 1])
def test_report_and_turns_are_independent_of_block_size(spark, block_rows):
    repair = ConversationRepair(
        turns_table(spark, malformed_turns()), block_rows=block_rows
    )
    report, turns = reference_repair(malformed_turns())
    assert as_multiset(repair_digests(repair)) == as_multiset(report)
    assert as_multiset(repair.report()) == as_multiset(row[:-2] for row in report)
    assert as_multiset(repair.turns()) == as_multiset(turns)
    assert as_multiset(repair.changes()) == as_multiset(
        reference_changes(malformed_turns())
    )


@pytest.mark.parametrize("block_rows", [2048, 1])
def test_gap_count_is_capped_at_max_long(spark, block_rows):
    rows = [(1, number, "user", "Hi.") for number in (-(2**63), -1, 0, 2**63 - 1)]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    assert (
        ConversationRepair(turns, block_rows=block_rows).report().first().gaps
        == 2**63 - 1
    )


def test_empty_table(spark):
    repair = ConversationRepair(turns_table(spark, []))
    assert repair.report().collect() == repair.turns().collect() == []
    assert repair.changes().collect() == repair_digests(repair).collect() == []


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(SettingsError):
        ConversationRepair(turns_table(spark, []), EditCosts(insert=0))
