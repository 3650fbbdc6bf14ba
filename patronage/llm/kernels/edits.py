"""Find the minimum-cost edits that make a block of turns match the role pattern ``(s?(ua)+)?``.

A cost vector holds the minimum remaining cost from a given row for each state of that pattern. The
backward pass checkpoints every sqrt(n)-th vector. The forward pass recomputes the vectors between
checkpoints and picks an optimal edit at each step, breaking ties alphabetically by edit code.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from patronage.llm.kernels.arrays import each_value

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
VALID_ROLE_PAIRS = ("su", "ua", "au")

# Each row is encoded as a symbol: its role initial (? for an unknown role) plus its fault initial.
ROLE_INITIALS = "sua"
FAULTS = ("blank", "duplicate", "truncated")
FAULT_NAMES = {fault[0]: fault for fault in FAULTS}
NO_FAULT = "-"

REPAIR_METRICS = ("gaps", *FAULTS, "illegal", "cost")
TURN_TYPE = pa.struct(
    {"turn": pa.int64()} | dict.fromkeys(["role", "text", "edit"], pa.string())
)
REPAIR_TYPE = pa.struct(
    dict.fromkeys(REPAIR_METRICS, pa.int64())
    | {"audit": pa.string(), "turns": pa.list_(TURN_TYPE)}
)
CHANGE_TYPE = pa.struct(
    {
        "edit": pa.string(),
        "fault": pa.string(),
        "old_turn": pa.int64(),
        "old_role": pa.string(),
    }
    | {"turn": pa.int64(), "role": pa.string(), "cost": pa.int64()}
)
INT64_MAX = 2**63 - 1

Vector = Sequence[float]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class EditStep(NamedTuple):
    """A single edit, with its source row (None for inserts) and output turn (None for deletes)."""

    edit: str
    fault: str | None
    old_turn: int | None
    old_role: str | None
    turn: int | None
    role: str | None
    cost: int
    text: str


class EditSolver:
    """Dynamic programming solver for the minimum-cost edit sequence."""

    def __init__(self, costs: EditCosts) -> None:
        self._insert = costs.insert
        faults = NO_FAULT + "".join(FAULT_NAMES)
        self._moves = {
            role_initial
            + fault: [_moves(state, role_initial, fault, costs) for state in STATES]
            for role_initial, fault in itertools.product(f"{ROLE_INITIALS}?", faults)
        }
        self.ending = self._with_inserts(
            [0 if state in COMPLETE else math.inf for state in STATES]
        )

    def transfer(self, symbols: Sequence[str]) -> list[Vector]:
        """Return a block's transition cost matrix, indexed by exit state and then entry state."""
        terminal_vectors = (
            [0 if state == end else math.inf for state in STATES] for end in STATES
        )
        return [self._backward(symbols, vector) for vector in terminal_vectors]

    def passages(
        self, symbols: Sequence[str], exit_costs: Vector
    ) -> list[tuple[int, int]]:
        """Return a block's exit state and output turn count for each entry state."""
        outcomes = []
        for state in STATES:
            n_turns = 0
            for edit, _, state, _ in self._walk(symbols, state, exit_costs):
                n_turns += edit != "D"
            outcomes.append((state, n_turns))
        return outcomes

    def repair(self, block: dict) -> dict:
        """Repair a block's ``rows`` and return a ``REPAIR_TYPE`` record.

        ``setting`` is the block's context in a longer conversation, or null for an unsplit one.
        """
        rows = block["rows"]
        steps = list(self._steps(block))
        previous = (block["setting"] or {}).get("previous")
        faults = [step.fault for step in steps]
        return {
            **{fault: faults.count(fault) for fault in FAULTS},
            **_count_sequence_errors([previous, *rows] if previous else rows),
            "cost": sum(step.cost for step in steps),
            "audit": "".join(step.edit for step in steps),
            "turns": [
                (step.turn, step.role, step.text, step.edit)
                for step in steps
                if step.edit != "D"
            ],
        }

    def changes(self, block: dict) -> list[tuple]:
        """Return a ``CHANGE_TYPE`` record per edit, skipping unchanged rows that have no fault."""
        return [
            step[:-1] for step in self._steps(block) if step.edit != "K" or step.fault
        ]

    def _steps(self, block: dict) -> Iterator[EditStep]:
        symbols = block["symbols"]
        context = block["setting"] or {}
        state = context.get("state", START)
        exit_costs = context.get("after", self.ending)
        pending = zip(block["rows"], symbols, strict=True)
        turn_numbers = itertools.count(context.get("first_turn", 0))
        for edit, role, _, cost in self._walk(
            symbols, state, exit_costs, context.get("is_last", True)
        ):
            if edit == "I":
                yield EditStep(
                    edit, None, None, None, next(turn_numbers), role, cost, ""
                )
                continue
            row, symbol = next(pending)
            old_fields = FAULT_NAMES.get(symbol[1]), row["number"], row["role"]
            role = row["role"] if edit == "K" else role
            new_fields = (None, None) if edit == "D" else (next(turn_numbers), role)
            yield EditStep(edit, *old_fields, *new_fields, cost, row["text"])

    def _walk(
        self,
        symbols: Sequence[str],
        state: int,
        exit_costs: Vector,
        is_last: bool = False,
    ) -> Iterator[tuple[str, str, int, int]]:
        """Yield ``(edit, expected role, next state, cost)`` along the optimal path."""
        for symbol, (current_costs, next_costs) in zip(
            symbols, self._vectors(symbols, exit_costs), strict=True
        ):
            edit = "I"
            while edit == "I":
                role = EXPECTED_ROLE[state]
                edit, state, cost = next(
                    (op, target, cost)
                    for op, target, cost in self._moves[symbol][state]
                    if current_costs[state]
                    == cost + (current_costs if op == "I" else next_costs)[target]
                )
                yield edit, role, state, cost
        while is_last and state not in COMPLETE:
            role, state = EXPECTED_ROLE[state], STATE_AFTER_EXPECTED_ROLE[state]
            yield "I", role, state, self._insert

    def _vectors(
        self, symbols: Sequence[str], exit_costs: Vector
    ) -> Iterator[tuple[Vector, Vector]]:
        """Yield the cost vectors before and after each row, keeping about 2 * sqrt(n) in memory."""
        stride = math.isqrt(len(symbols)) + 1
        starts = range(0, len(symbols), stride)
        checkpoints = [exit_costs]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self._backward(symbols[start : start + stride], checkpoints[-1])
            )
        for start in starts:
            segment = reversed(symbols[start : start + stride])
            vectors = list(
                itertools.accumulate(segment, self._before, initial=checkpoints.pop())
            )
            yield from itertools.pairwise(reversed(vectors))

    def _backward(self, symbols: Sequence[str], vector: Vector) -> Vector:
        for symbol in reversed(symbols):
            vector = self._before(vector, symbol)
        return vector

    def _before(self, next_costs: Vector, symbol: str) -> Vector:
        return self._with_inserts(
            [
                min(
                    [
                        cost + next_costs[target]
                        for op, target, cost in transitions
                        if op != "I"
                    ]
                )
                for transitions in self._moves[symbol]
            ]
        )

    def _with_inserts(self, vector: list[float]) -> Vector:
        """Relax insert transitions in place, ``AFTER_USER`` first as two inserts cycle back to it."""
        for state in (AFTER_USER, START, AFTER_SYSTEM, AFTER_ASSISTANT):
            vector[state] = min(
                vector[state], self._insert + vector[STATE_AFTER_EXPECTED_ROLE[state]]
            )
        return vector


def checkpoints(blocks: pa.Table, terminal_costs: Vector) -> pa.Table:
    """Compute the cost vector ``after`` each block of a conversation from its ``transfer`` matrices."""
    blocks = blocks.sort_by([("block", "descending")])
    vectors = [terminal_costs]
    for transfer in each_value(blocks["transfer"][:-1]):
        path_costs = [
            [cost + remaining for cost in to_exit]
            for to_exit, remaining in zip(transfer, vectors[-1])
        ]
        vectors.append(list(map(min, *path_costs)))
    exit_costs = pa.array(vectors, pa.list_(pa.float64()))
    return blocks.select(["key", "block"]).append_column("after", exit_costs)


def entries(blocks: pa.Table) -> pa.Table:
    """Compute each block's entry ``state`` and ``first_turn`` from a conversation's ``passages``."""
    blocks = blocks.sort_by("block")
    states = [START]
    first_turns = [0]
    for outcomes in each_value(blocks["passages"][:-1]):
        state, n_turns = outcomes[states[-1]]
        states.append(state)
        first_turns.append(first_turns[-1] + n_turns)
    with_state = blocks.select(["key", "block"]).append_column(
        "state", pa.array(states)
    )
    return with_state.append_column("first_turn", pa.array(first_turns))


def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Aggregate a stream of repaired blocks into per-conversation metrics, audit trail and digest."""
    blocks = (
        block for batch in batches for block in each_value(batch.to_struct_array())
    )
    for conv_id, conv_blocks in itertools.groupby(
        blocks, lambda block: block["conv_id"]
    ):
        totals, audit, digest, separator = (
            dict.fromkeys(REPAIR_METRICS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for block in conv_blocks:
            totals = {
                name: min(total + block[name], INT64_MAX)
                for name, total in totals.items()
            }
            audit.append(block["audit"])
            if block["lines"]:
                digest.update(separator + block["lines"])
                separator = b"\n"
        yield conv_id, *totals.values(), "".join(audit), digest.hexdigest()


def _moves(
    state: int, role_initial: str, fault: str, costs: EditCosts
) -> list[tuple[str, int, int]]:
    """Return ``(edit code, next state, cost)`` for each valid edit at a row, sorted by edit code."""
    transitions = [
        ("D", state, costs.delete),
        ("I", STATE_AFTER_EXPECTED_ROLE[state], costs.insert),
    ]
    if fault in (NO_FAULT, "t"):
        penalty = costs.truncated * (fault == "t")
        if role_initial == EXPECTED_ROLE[state][0]:
            transitions.append(("K", STATE_AFTER_EXPECTED_ROLE[state], penalty))
        elif (state, role_initial) == (START, "s"):
            transitions.append(("K", AFTER_SYSTEM, penalty))
        transitions.append(
            ("R", STATE_AFTER_EXPECTED_ROLE[state], costs.rerole + penalty)
        )
    return transitions


def _count_sequence_errors(rows: Sequence[dict]) -> dict[str, int]:
    """Count missing turn numbers and invalid role transitions between consecutive rows."""
    gaps = illegal = 0
    for row, next_row in itertools.pairwise(rows):
        if row["number"] is not None:
            gaps += max(next_row["number"] - row["number"] - 1, 0)
        illegal += row["role"][:1] + next_row["role"][:1] not in VALID_ROLE_PAIRS
    return {"gaps": min(gaps, INT64_MAX), "illegal": illegal}
