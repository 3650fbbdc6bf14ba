"""Orders the turns within each conversation, even when conversation lengths are heavily skewed.

Turns are sorted by number, then by role and full text. An ordinary conversation is sorted within a
single partition. A long one is range-partitioned across all tasks and sorted into the same order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.corpus import store
from patronage.operators.ranking import number_sorted_rows
from patronage.operators.skew import MAX_BROADCAST_KEYS, join_lookup_table
from patronage.runtime import materialise

TURN_SORT_COLUMNS = ("number", "role", "text")


@dataclass(frozen=True)
class Conversations:
    """Turns with their 0-based position in the conversation, ``at``.

    ``ordinary`` is partitioned by ``conv_id``. ``long`` holds the persisted turns of long
    conversations with their conversation's ``key`` and ``length``, or is None if there are none.
    ``longest`` is the maximum turn count among the long conversations.
    """

    ordinary: DataFrame
    long: DataFrame | None
    longest: int


def order_turns(turns: DataFrame, max_turns: int) -> Conversations:
    """Order ``turns`` (key, number, role, text). Conversations over ``max_turns`` count as long.

    The key wraps ``conv_id`` in a struct to make joins null-safe. Roles and texts must not be null.
    Detecting long conversations reads only the key column.
    """
    lengths = turns.groupBy("key").agg(F.count("*").alias("length"))
    lengths = materialise(lengths.filter(F.col("length") > max_turns))
    n_long, max_length = lengths.agg(F.count("*"), F.max("length")).first()
    long_turns = None
    if n_long:
        long_keys = F.broadcast(lengths) if n_long <= MAX_BROADCAST_KEYS else lengths
        long_turns = _range_sort(turns.join(long_keys, "key", "left_semi"))
        turns = turns.join(long_keys, "key", "left_anti")
    position = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*TURN_SORT_COLUMNS))
        .cast("long")
        - 1
    )
    ordinary_turns = (
        turns.select("*", "key.conv_id").drop("key").withColumn("at", position)
    )
    return Conversations(ordinary_turns, long_turns, max_length or 0)


def _range_sort(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation using a range-partitioned sort.

    Spark samples the range keys, so a text is included in them only when it breaks a tie.
    Duplicate rows may appear in any order, and are spread across ranges by source partition id.
    """
    hashed = turns.withColumn("tie", F.xxhash64("key", "number", "role"))
    has_conflict = F.expr("min(xxhash64(text)) < max(xxhash64(text)) AS is_contested")
    conflicts = materialise(
        hashed.groupBy("tie").agg(has_conflict).filter("is_contested")
    )
    flagged = join_lookup_table(
        hashed.withColumn("origin", F.spark_partition_id()), conflicts, ["tie"]
    )
    tiebreaker = F.when(F.col("is_contested"), F.col("text"))
    partitioned = flagged.repartitionByRange(
        "key", "number", "role", tiebreaker, "origin"
    )
    numbered, _ = number_sorted_rows(
        partitioned.sortWithinPartitions("key", *TURN_SORT_COLUMNS), store
    )
    extents = numbered.groupBy("key").agg(
        F.expr("min(position) first"), F.expr("count(*) length")
    )
    numbered = join_lookup_table(numbered, materialise(extents), ["key"])
    return numbered.select(*turns.columns, "length", F.expr("position - first AS at"))
