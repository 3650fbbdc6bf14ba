"""Formats conversations as training windows within a token budget, using only Spark SQL.

A turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>`` plus a newline. Roles and texts
are escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more
backslashes. Escaped content cannot contain a special token, and removing the backslash restores it.

Prefix sums of token counts determine spans of whole turns. Later windows repeat the system turn and
some recent history as context only, so each assistant text is in the loss mask exactly once.

The texts of an ordinary conversation are shuffled once. A very long conversation is split into
segments, and a hierarchical prefix scan propagates the open window to each one. Only the budget
ends a window, so the result does not depend on segment boundaries.
"""

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import SettingsError
from patronage.llm.conversations import Conversations, order_turns
from patronage.llm.corpus import or_empty
from patronage.llm.token_estimates import TokenEstimator, byte_bound
from patronage.operators.skew import join_lookup_table, salted_join
from patronage.runtime import materialise

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
SEGMENT_KEY = ["key", "segment"]
SCAN_FAN_IN = 32

# A window is identified by its first new turn, ``fresh``, and includes all turns ending by ``reach``.
NO_WINDOW = "named_struct('reach', -1L, 'fresh', -1L)"


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the history repeated as context.

    ``segment_turns`` is how many turns of a conversation a task holds at a time. It does not affect
    the result.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512

    def __post_init__(self) -> None:
        if min(self.tokens, self.segment_turns) < 1 or self.history_turns < 0:
            raise SettingsError(
                "budget and segments must be positive, and history not negative"
            )


DEFAULT_BUDGET = TokenBudget()


def build_chat_windows(
    turns: DataFrame,
    budget: TokenBudget = DEFAULT_BUDGET,
    tokens: TokenEstimator = byte_bound,
) -> DataFrame:
    """Build training windows from ``turns`` (conv_id, turn, role, text).

    Each window has ``first_turn`` (the 0-based index of its first new turn), its ``formatted``
    text, ``n_tokens``, ``n_context`` (the number of leading turns repeated as context), and
    ``loss_spans`` (0-based starts and lengths in characters). ``tokens`` estimates the size of a
    formatted turn; see ``token_estimates``. It may also return a column of exact counts.

    Turns are never split: an oversized turn gets its own window, flagged ``over_budget``. Null
    roles and texts are treated as empty. Duplicate rows are kept. Turn numbers are used only for
    ordering, so they may have gaps, and nulls sort last. Ties are broken by role and full text.
    Null ids form one conversation. The system turn is a conversation's first turn with that role.
    Other columns are ignored, and empty input produces no windows.
    """
    return functools.reduce(DataFrame.union, build_window_tables(turns, budget, tokens))


def build_window_tables(
    turns: DataFrame,
    budget: TokenBudget = DEFAULT_BUDGET,
    tokens: TokenEstimator = byte_bound,
) -> list[DataFrame]:
    """Return the ``build_chat_windows`` rows for ordinary conversations, then for any long ones.

    The first DataFrame is partitioned by conversation; a union would lose that partitioning.
    """
    role, text = or_empty("role"), or_empty("text")
    normalised = turns.select(
        F.struct("conv_id").alias("key"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("number"),
        role,
        text,
        F.greatest(tokens(_format_turn(role, text)).cast("long"), F.lit(1)).alias(
            "tokens"
        ),
    )
    conversations = order_turns(normalised, budget.segment_turns)
    segments = _aggregate_segments(
        conversations.ordinary.withColumn("is_new", F.lit(True)), ["conv_id"], budget
    )
    tables = [_split_window_fragments(segments.withColumn("open", F.expr(NO_WINDOW)))]
    if conversations.long:
        tables.append(_window_long_conversations(conversations, budget))
    return [_format_windows(table, budget) for table in tables]


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window back into its original roles and texts."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(F.split_part(turn, F.lit(SEPARATOR), F.lit(n))) for n in (1, 2)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    turns = F.split(F.replace(formatted, F.lit(END)), f"\\Q{START}\\E")
    return F.transform(F.slice(turns, 2, F.size(turns)), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""
    return F.transform(
        spans, lambda span: unescape(formatted.substr(span.start + 1, span.length))
    )


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain a special token."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _window_long_conversations(
    conversations: Conversations, budget: TokenBudget
) -> DataFrame:
    """Scan segments without their texts, then split the full segments and merge window fragments."""
    turns = conversations.long
    max_segments = math.ceil(conversations.longest / budget.segment_turns)
    system_positions = (
        turns.filter("role = 'system'").groupBy("key").agg(F.min("at").alias("system"))
    )
    turns = join_lookup_table(turns, materialise(system_positions), ["key"])
    segment_metadata = _assign_segments(turns.withColumn("text", F.lit("")), budget)
    open_windows = _scan_open_windows(
        materialise(segment_metadata.drop("turns")), max_segments, budget.tokens
    )
    fragments = _split_window_fragments(
        _assign_segments(turns, budget).join(open_windows, SEGMENT_KEY)
    )
    sorted_turns = F.flatten(F.sort_array(F.collect_list("turns"))).alias("turns")
    return fragments.groupBy("key.conv_id", "fresh").agg(sorted_turns)


def _assign_segments(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group turns into segments by position, replicating them where they may be needed as context."""
    size = budget.segment_turns
    last_use = f"if(at = system, at, least(at + {budget.history_turns}, length - 1))"
    target_segments = F.expr(f"explode(sequence(at DIV {size}, {last_use} DIV {size}))")
    primary_segment = F.expr(f"at DIV {size}")
    later_segments = turns.filter(f"at % {size} = 0 AND at > system").select(
        "key", primary_segment.alias("segment")
    )
    system_turns = salted_join(
        later_segments, materialise(turns.filter("at = system")), ["key"], "inner"
    )
    assigned = turns.withColumn("segment", target_segments).unionByName(system_turns)
    return _aggregate_segments(
        assigned.withColumn("is_new", primary_segment == F.col("segment")),
        SEGMENT_KEY,
        budget,
    )


def _aggregate_segments(
    assigned_turns: DataFrame, keys: list[str], budget: TokenBudget
) -> DataFrame:
    """Aggregate to one row per segment: its ``turns``, new ``tokens``, and one step per new turn.

    A step holds the turn's start and end token offsets, and the window that the turn would open.
    """
    segment_spec = Window.partitionBy(*keys).orderBy("at")
    running_frame = segment_spec.rowsBetween(Window.unboundedPreceding, 0)
    running_aggs = {
        "end": F.sum("tokens").over(running_frame),
        "context": F.sum(F.expr("if(is_new, 0, tokens)")).over(running_frame),
        "system": F.min(F.expr("if(role = 'system', struct(at, tokens), NULL)")).over(
            running_frame
        ),
    }
    recent_turns = F.collect_list(F.expr("struct(at, end - tokens AS start)"))
    rows = assigned_turns.withColumns(running_aggs).withColumn(
        "recent", recent_turns.over(segment_spec.rowsBetween(-budget.history_turns, 0))
    )

    def get_max_end(first_turn: Column) -> Column:
        system_tokens = F.when(
            F.col("system.at") < first_turn.at, F.col("system.tokens")
        ).otherwise(0)
        return first_turn.start + budget.tokens - system_tokens

    def can_start_window(turn: Column) -> Column:
        fits_budget = (start - turn.start <= budget.history_tokens) & (
            end <= get_max_end(turn)
        )
        return fits_budget | (turn.at == F.col("at"))

    end = F.col("end")
    start = F.col("end") - F.col("tokens")
    first_turn = F.array_min(F.filter("recent", can_start_window))
    offsets = {
        "start": start,
        "end": end,
        "reach": F.greatest(get_max_end(first_turn), end),
    }
    relative_offsets = (
        (value - F.col("context")).alias(name) for name, value in offsets.items()
    )
    step = F.struct(
        *relative_offsets, F.col("at").alias("fresh"), first_turn.at.alias("lead")
    )
    turn = F.expr("struct(at, role, text, tokens, at <=> system.at AS is_retained)")
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("is_new"), step))).alias("steps"),
        F.expr("sum(if(is_new, tokens, 0)) AS tokens"),
    )


def _scan_open_windows(
    segments: DataFrame, max_segments: int, max_tokens: int
) -> DataFrame:
    """Find the ``open`` window at each segment's start, given up to ``max_segments`` per conversation.

    That window always ends within ``max_tokens``. A segment can therefore be summarised by the steps
    starting in that range, each with the window left open at the segment's end if the step opens
    one. Concatenated summaries are themselves steps, so the parent level is scanned recursively.
    """
    if max_segments <= 1:
        return segments.select(*SEGMENT_KEY, F.expr(NO_WINDOW).alias("open"))

    def summarise_step(step: Column) -> Column:
        last_window = _advance_window(
            F.col("steps"), _window_struct(step.reach, step.fresh)
        )
        shift = F.col("shift")
        offsets = {"start": step.start, "end": step.end, "reach": last_window.reach}
        shifted = ((value + shift).alias(name) for name, value in offsets.items())
        return F.struct(*shifted, last_window.fresh.alias("fresh"))

    def resolve_open_window(child: Column, index: Column) -> Column:
        incoming = _advance_window(
            F.flatten(F.slice("children.steps", 1, index)), F.col("open")
        )
        window = _window_struct(incoming.reach - child["shift"], incoming.fresh)
        return F.struct(child.segment.alias("segment"), window.alias("open"))

    sibling_spec = Window.partitionBy("key", "parent").orderBy("segment")
    segments = segments.withColumn("parent", F.expr(f"segment DIV {SCAN_FAN_IN}"))
    segments = segments.withColumn(
        "shift", F.sum("tokens").over(sibling_spec) - F.col("tokens")
    )
    summary = F.transform(
        F.filter("steps", lambda step: step.start <= max_tokens), summarise_step
    )
    children = F.sort_array(
        F.collect_list(F.struct("segment", "shift", summary.alias("steps")))
    )
    parents = segments.groupBy("key", F.col("parent").alias("segment"))
    parents = materialise(
        parents.agg(children.alias("children"), F.sum("tokens").alias("tokens"))
    )
    parent_steps = parents.select(
        *SEGMENT_KEY, F.flatten("children.steps").alias("steps"), "tokens"
    )
    resolved = parents.join(
        _scan_open_windows(
            parent_steps, math.ceil(max_segments / SCAN_FAN_IN), max_tokens
        ),
        SEGMENT_KEY,
    )
    return materialise(
        resolved.select("key", F.inline(F.transform("children", resolve_open_window)))
    )


def _window_struct(reach: Column, first_new_turn: Column) -> Column:
    return F.struct(reach.alias("reach"), first_new_turn.alias("fresh"))


def _advance_window(steps: Column, initial_window: Column) -> Column:
    """Return the window left open after applying ``steps`` to ``initial_window``."""

    def apply_step(current: Column, step: Column) -> Column:
        return F.when(
            step.end > current.reach, _window_struct(step.reach, step.fresh)
        ).otherwise(current)

    return F.aggregate(steps, initial_window, apply_step)


def _split_window_fragments(segments: DataFrame) -> DataFrame:
    """Return one row per window with new turns in a segment, holding its ``turns`` from that segment.

    The incoming ``open`` window has a null ``lead``, because an earlier fragment holds its context.
    """

    def accumulate_spans(spans: Column, step: Column) -> Column:
        fits_budget = step.end <= F.element_at(spans, -1).reach
        return F.when(fits_budget, spans).otherwise(
            F.array_append(spans, step.dropFields("start", "end"))
        )

    def build_fragment(span: Column, index: Column) -> Column:
        def is_in_span(turn: Column) -> Column:
            is_new = turn.at >= F.col("steps")[0].fresh
            is_eligible = turn.is_retained | (turn.at >= span.lead)
            is_after_span = F.equal_null(
                turn.at >= F.get("spans", index + 1).fresh, F.lit(True)
            )
            return (
                F.when(span.lead.isNull(), is_new).otherwise(is_eligible)
                & ~is_after_span
            )

        return F.struct(
            span.fresh.alias("fresh"), F.filter("turns", is_in_span).alias("taken")
        )

    initial_spans = F.array(F.col("open").withField("lead", F.lit(None).cast("long")))
    with_spans = segments.withColumn(
        "spans", F.aggregate("steps", initial_spans, accumulate_spans)
    )
    fragments = with_spans.select(
        "*", F.inline(F.transform("spans", build_fragment))
    ).filter("size(taken) > 0")
    return fragments.withColumn("turns", F.col("taken"))


def _format_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    counts = {
        "n_tokens": F.expr(
            "aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens)"
        ),
        "n_context": F.expr("size(filter(turns.at, at -> at < fresh))"),
    }
    formatted_turns = F.transform(
        "turns", lambda turn: _format_turn(turn.role, turn.text)
    )
    return windows.withColumns(counts | {"written": formatted_turns}).select(
        "conv_id",
        F.col("fresh").alias("first_turn"),
        F.array_join("written", "").alias("formatted"),
        "n_tokens",
        (F.col("n_tokens") > budget.tokens).alias("over_budget"),
        "n_context",
        _loss_spans(F.col("turns"), F.col("written"), F.col("n_context")).alias(
            "loss_spans"
        ),
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _format_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit(START), escape(role), F.lit(SEPARATOR), escape(text), F.lit(END)
    )


def _loss_spans(turns: Column, written: Column, n_context: Column) -> Column:
    prefix_len = len(START + "assistant" + SEPARATOR)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        span = F.struct(acc.offset + prefix_len, turn.chars - prefix_len - len(END))
        spans = F.concat(
            acc.spans,
            F.slice(F.array(span).cast(spans_type), 1, _indicator(turn.is_target)),
        )
        return F.struct((acc.offset + turn.chars).alias("offset"), spans.alias("spans"))

    def measure_turn(turn: Column, index: Column) -> Column:
        is_target = (turn.role == "assistant") & (index >= n_context)
        return F.struct(
            F.length(written[index]).alias("chars"), is_target.alias("is_target")
        )

    spans_type = "array<struct<start: int, length: int>>"
    initial_state = F.struct(
        F.lit(0).alias("offset"), F.array().cast(spans_type).alias("spans")
    )
    return F.aggregate(
        F.transform(turns, measure_turn), initial_state, accumulate_spans
    ).spans
