"""Repairs the structure of conversations with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
The edits are keep (K), change role (R), delete (D) and insert an empty turn (I). Blank and
duplicate rows are always deleted. Cost ties go to the lexicographically smallest edit sequence.

The search uses dynamic programming with square-root checkpointing; see ``kernels.edits``. A long
conversation is split into at most sqrt(n) blocks that are processed in parallel. The single-task
passes read only a few numbers per block: a backward pass sets the checkpoints, and a forward pass
finds each block's entry state. The edits do not depend on the block boundaries.
"""

import functools
from collections.abc import Callable
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patronage.errors import SettingsError
from patronage.llm.conversations import TURN_SORT_COLUMNS, order_turns
from patronage.llm.corpus import or_empty
from patronage.llm.kernels import edits
from patronage.llm.kernels.arrays import each_value
from patronage.llm.kernels.edits import (
    CHANGE_TYPE,
    REPAIR_METRICS,
    ROLE_INITIALS,
    REPAIR_TYPE,
    NO_FAULT,
    EditCosts,
    EditSolver,
)
from patronage.operators.skew import salted_join
from patronage.runtime import materialise

DEFAULT_COSTS = EditCosts()
BLOCK_ROWS = 2048
BLOCK_KEYS = ["key", "block"]
WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"


class ConversationRepair:
    """Repairs ``turns`` (conv_id, turn, role, text). ``block_rows`` affects only performance.

    Each row gets the first fault that applies: blank if it contains nothing but ASCII whitespace,
    duplicate if an earlier row has the same role and text, or truncated if its last non-whitespace
    character is not one of ``.!?``. Roles are identified by their first letter.

    Null roles and texts are treated as empty. Rows are ordered by ``turn`` with nulls first, then
    by role and text. A repeated row is a duplicate. Null ids form one conversation. Texts of any
    length pass through unchanged, one block at a time. Other columns are ignored, and an empty
    input gives no rows.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = DEFAULT_COSTS,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        if min(costs.insert, block_rows) < 1 or min(astuple(costs)) < 0:
            raise SettingsError(
                "inserts and blocks must be positive, and no cost negative"
            )
        normalised = turns.select(
            F.struct("conv_id").alias("key"),
            F.col("turn").cast("long").alias("number"),
            or_empty("role"),
            or_empty("text"),
        )
        self._editor = EditSolver(costs)
        ordered = order_turns(normalised, block_rows)
        self._tables = [_group_whole_conversations(ordered.ordinary)]
        if ordered.long:
            self._tables.append(
                _split_into_blocks(ordered.long, self._editor, block_rows)
            )

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit``."""
        blocks = functools.reduce(DataFrame.union, self.block_tables())
        return blocks.select("conv_id", F.inline("turns"))

    def changes(self) -> DataFrame:
        """Return one row per edit for review, omitting valid rows that are kept unchanged.

        The columns are ``conv_id``, ``edit``, the row's ``fault``, ``old_turn`` and ``old_role``
        (null for an insert), the repaired ``turn`` and ``role`` (null for a deletion), and
        ``cost``.
        """
        change_dfs = self._applied(self._editor.changes, pa.list_(CHANGE_TYPE))
        return functools.reduce(DataFrame.union, change_dfs).select(
            "conv_id", F.inline("result")
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts and total edit ``cost``.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
        faults; and ``illegal`` counts invalid role transitions between adjacent turns. For long
        conversations, only these per-block metrics are aggregated.
        """
        single_block_df, *multi_block_dfs = (
            blocks.select("conv_id", *REPAIR_METRICS) for blocks in self.block_tables()
        )
        totals = (
            blocks.groupBy("conv_id").agg(*map(_sum_over_blocks, REPAIR_METRICS))
            for blocks in multi_block_dfs
        )
        return functools.reduce(DataFrame.union, totals, single_block_df)

    def block_tables(self) -> list[DataFrame]:
        """Return each ``block`` with its metrics, edit sequence (``audit``) and ``turns``.

        The first table has one block per normal-length conversation. A second table is included if
        there are long conversations.
        """
        repaired = self._applied(self._editor.repair, REPAIR_TYPE)
        return [blocks.select("conv_id", "block", "result.*") for blocks in repaired]

    def _applied(self, func: Callable, return_type: pa.DataType) -> list[DataFrame]:
        result = _apply_per_row(
            func, return_type, F.struct("rows", "symbols", "setting")
        ).alias("result")
        return [blocks.select("conv_id", "block", result) for blocks in self._tables]


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    first_position = F.min("at").over(Window.partitionBy("conv_id", "role", "text"))
    encoded = turns.withColumn(
        "symbol", _encode_turn_symbol(_last_character(), F.col("at") > first_position)
    )
    symbols = _collect_sorted_rows("symbol").symbol.alias("symbols")
    blocks = encoded.groupBy("conv_id").agg(
        _collect_sorted_rows(*TURN_SORT_COLUMNS), symbols
    )
    null_context = F.lit(None).cast("struct<state: long>")
    return blocks.withColumns({"block": F.lit(0).cast("long"), "setting": null_context})


def _split_into_blocks(
    turns: DataFrame, solver: EditSolver, block_rows: int
) -> DataFrame:
    """Split long conversations into blocks, each with the context (``setting``) needed to repair it."""
    turns = turns.withColumn(
        "block", F.expr(f"at DIV greatest(ceil(sqrt(length)), {block_rows})")
    )
    plan = materialise(_symbols_by_block(turns))
    terminal_costs = solver.ending

    def compute_checkpoints(blocks: pa.Table) -> pa.Table:
        return edits.checkpoints(blocks, terminal_costs)

    def run_pass(
        blocks: DataFrame, summary: Column, pass_fn: Callable, *output_exprs: str
    ) -> DataFrame:
        schema = blocks.selectExpr(*BLOCK_KEYS, *output_exprs).schema
        results = (
            blocks.select(*BLOCK_KEYS, summary)
            .groupBy("key")
            .applyInArrow(pass_fn, schema)
        )
        return materialise(blocks.join(results, BLOCK_KEYS))

    transfer = _apply_per_row(
        solver.transfer, pa.list_(pa.list_(pa.float64())), "symbols"
    ).alias("transfer")
    plan = run_pass(
        plan, transfer, compute_checkpoints, "CAST(NULL AS array<double>) AS after"
    )
    transitions = _apply_per_row(
        solver.passages, pa.list_(pa.list_(pa.int64())), "symbols", "after"
    )
    plan = run_pass(
        plan, transitions.alias("passages"), edits.entries, "0L state", "0L first_turn"
    )

    block_window = Window.partitionBy("key").orderBy("block")
    previous = F.lag("last").over(block_window)
    is_last = F.lead("block").over(block_window).isNull()
    boundaries = plan.select(
        *BLOCK_KEYS, previous.alias("previous"), is_last.alias("is_last")
    )
    context = F.struct("state", "after", "first_turn", "previous", "is_last").alias(
        "setting"
    )
    block_contexts = plan.join(boundaries, BLOCK_KEYS).select(
        *BLOCK_KEYS, "key.conv_id", "symbols", context
    )
    return (
        turns.groupBy(*BLOCK_KEYS)
        .agg(_collect_sorted_rows(*TURN_SORT_COLUMNS))
        .join(block_contexts, BLOCK_KEYS)
    )


def _symbols_by_block(turns: DataFrame) -> DataFrame:
    """Encode each block's turns, finding duplicates by content hash and salting skewed join keys."""
    content_hash = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias(
        "content"
    )
    hashed_turns = turns.select(
        *BLOCK_KEYS,
        "at",
        "number",
        "role",
        _last_character().alias("end"),
        content_hash,
    )
    hashed_turns = materialise(hashed_turns)
    first_occurrences = hashed_turns.groupBy("key", "content").agg(
        F.expr("min(at) first"), F.expr("count(*) n")
    )
    encoded = salted_join(
        hashed_turns, first_occurrences.where("n > 1"), ["key", "content"], "left"
    )
    encoded = encoded.withColumn(
        "symbol", _encode_turn_symbol(F.col("end"), F.col("at") > F.col("first"))
    )
    last_turn = F.max_by(F.struct("number", "role"), "at").alias("last")
    return encoded.groupBy(*BLOCK_KEYS).agg(
        _collect_sorted_rows("symbol").symbol.alias("symbols"), last_turn
    )


def _sum_over_blocks(name: str) -> Column:
    """Sum a metric, capped at the int64 maximum because turn number gaps can overflow a long."""
    total = F.sum(F.col(name).cast("decimal(38)"))
    return F.least(total, F.lit(edits.INT64_MAX)).cast("long").alias(name)


def _last_character() -> Column:
    return F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))


def _encode_turn_symbol(last_char: Column, is_duplicate: Column) -> Column:
    role_initial = F.left("role", F.lit(1))
    fault = (
        F.when(last_char == "", "b")
        .when(is_duplicate, "d")
        .when(~last_char.isin(*SENTENCE_ENDS), "t")
    )
    return F.concat(
        F.when(role_initial.isin(*ROLE_INITIALS), role_initial).otherwise("?"),
        fault.otherwise(NO_FAULT),
    )


def _collect_sorted_rows(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("at", *columns))).alias("rows")


def _apply_per_row(
    func: Callable, return_type: pa.DataType, *arguments: Column | str
) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(each_value, columns))), return_type)

    return apply(*arguments)
