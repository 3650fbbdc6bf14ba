"""Partitions documents into size-bounded shards and computes corpus-wide counts for each shard."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.corpus import row_key, text_bytes
from patronage.llm.kernels.arrays import ROW_BYTES, counted
from patronage.llm.kernels.tallies import (
    FREQUENCY_LEVEL_SCHEMA,
    FINGERPRINT_COUNT_SCHEMA,
    Hop,
    route,
)

SHARD_BYTES = 4 << 20
MIN_SHARD_BYTES = 256 << 10
MAX_BYTES_PER_TASK = 1 << 30
PARTS_PER_SHARD = 8
FAN_OUT = 1024


class Shards:
    """The texts of ``docs``, partitioned into shards of roughly ``shard_bytes``.

    Rows are hash-partitioned by id and text, so duplicates and skewed sources are distributed
    evenly. The texts are shuffled once, regardless of how many steps in a query read them.

    If ``overlap`` is set, long texts are split into numbered parts of ``part_bytes``, each extended
    by ``overlap`` bytes of the next part. Otherwise texts are not split, so a long text makes its
    shard larger.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        overlap: int | None = None,
    ) -> None:
        length = F.length(text_bytes())
        total_size, max_length = (
            n or 0 for n in docs.agg(F.sum(length + ROW_BYTES), F.max(length)).first()
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            math.ceil(total_size / shard_bytes),
            min(num_partitions, total_size // MIN_SHARD_BYTES),
            1,
        )
        self.part_bytes = math.ceil(shard_bytes / PARTS_PER_SHARD)
        self.has_parts = overlap is not None and max_length > self.part_bytes + overlap
        self._tasks = max(num_partitions, total_size // MAX_BYTES_PER_TASK)
        rows = docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("key"),
            F.expr("int(NULL) AS part"),
            text_bytes().alias("text"),
        )
        rows = self._in_parts(rows, overlap) if self.has_parts else rows
        shard_id = F.expr(
            f"(shiftrightunsigned(xxhash64(key), 2) + zeroifnull(part)) % {self.count}"
        )
        rows = rows.select(shard_id.alias("shard"), "doc_id", "key.*", "part", "text")
        self._texts = self.grouped(rows, "shard")

    def grouped(self, df: DataFrame, number: str) -> GroupedData:
        """Group by the sequential id column ``number``, distributing groups evenly across tasks."""
        partition_id = (F.col(number) % self._tasks).cast("int")
        partitioned = df.withColumn("task", partition_id).repartitionById(
            self._tasks, "task"
        )
        return partitioned.groupBy("task", number)

    def counts_of(
        self,
        fingerprint_fn: Callable[[list[bytes]], np.ndarray],
        most_shards: int | None = None,
    ) -> DataFrame:
        """Return the corpus-wide frequencies of each shard's fingerprints.

        ``most_shards`` caps how many neighbouring shards are counted for containing a fingerprint.
        Beyond the cap, only duplicates within those shards add to its count.
        """
        hops = route(self.count, FAN_OUT, most_shards or self.count)

        def emit_shard_counts(docs: pa.Table) -> pa.Table:
            counts = counted(fingerprint_fn(docs["text"].to_pylist()))
            return hops[0].send(docs["shard"][0].as_py(), counts)

        partial_counts = self._texts.applyInArrow(
            emit_shard_counts, from_arrow_schema(FINGERPRINT_COUNT_SCHEMA)
        )
        return self._answers(partial_counts, hops).withColumnRenamed("sender", "shard")

    def visit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the texts with ``side_input`` by shard and apply ``func`` to each group."""
        cogrouped = self._texts.cogroup(self.grouped(side_input, "shard"))
        return cogrouped.applyInArrow(func, from_arrow_schema(schema))

    def _answers(self, partial_counts: DataFrame, hops: Sequence[Hop]) -> DataFrame:
        (hop, *remaining_hops), cells, schema = (
            hops,
            self.grouped(partial_counts, "cell"),
            from_arrow_schema(FREQUENCY_LEVEL_SCHEMA),
        )

        def compute_frequencies(counts: pa.Table) -> pa.Table:
            return hop.answer(counts)

        def forward_counts(counts: pa.Table) -> pa.Table:
            return hop.relay(counts, remaining_hops[0])

        if not remaining_hops:
            return cells.applyInArrow(compute_frequencies, schema)
        frequencies = self._answers(
            cells.applyInArrow(
                forward_counts, from_arrow_schema(FINGERPRINT_COUNT_SCHEMA)
            ),
            remaining_hops,
        )
        cogrouped = cells.cogroup(self.grouped(frequencies, "sender"))
        return cogrouped.applyInArrow(
            lambda counts, responses: hop.answer(counts, responses), schema
        )

    def _in_parts(self, rows: DataFrame, overlap: int) -> DataFrame:
        """Split long texts into overlapping parts.

        The key is emitted by ``posexplode``; otherwise Spark would rehash the full text per part.
        """
        part_bytes = self.part_bytes
        fits_one_part = f"length(text) <= {self.part_bytes + overlap}"
        num_parts = f"int(if({fits_one_part}, 1, ceil((length(text) - {overlap}) / {part_bytes})))"
        explode_expr = f"posexplode(array_repeat(key, {num_parts})) AS (part, key)"
        return rows.selectExpr("doc_id", "text", explode_expr).selectExpr(
            "doc_id",
            "key",
            f"if({fits_one_part}, NULL, part) AS part",
            f"substring(text, part * {part_bytes} + 1, {part_bytes + overlap}) AS text",
        )
