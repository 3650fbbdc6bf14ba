"""A Parquet table with exactly-once writes, tracked by batch ID.

Each batch is written to its own directory (a part) and becomes visible only once a commit file
lists it, so a job that fails midway leaves the table unchanged. Recent parts of similar size are
periodically compacted, and a row is rewritten only when the parts being merged total at least four
times the size of its own.

Parts are sorted by slot, an integer sort key, so a lookup reads only the Parquet pages around the
requested slots regardless of table size; see ``slots``.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.errors import InputError
from patronage.operators import skew
from patronage.sources import storage
from patronage.sources.output import Output
from patronage.sources.slots import PAGE_ROWS, slot_quantiles, filter_by_slots

PARTS_PER_MERGE = 8

# Commits alternate between two files, so a partial write leaves the previous commit in effect.
COMMIT_FILES = ("_commit_0.json", "_commit_1.json")

# Each part's directory name, row count and slot quantiles.
Parts = list[Sequence]


class BatchTable:
    """Open or create the table ``name`` in an output directory. Assumes one writer at a time.

    ``key`` identifies a row for ``upsert`` and ``current``. ``slot`` is an integer SQL expression
    that defaults to a hash of the key and is fixed at table creation. Batch IDs must increase, as
    only the highest is stored. The table starts empty in a new generation of the output directory.

    Setting ``read_whole`` skips the sort and its shuffle on write. Lookups return the same rows
    but require a full table scan.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        ddl: str,
        key: Sequence[str] = (),
        slot: str | None = None,
        read_whole: bool = False,
    ) -> None:
        self._spark = output.spark
        self._path = output.path(name)
        self._ddl = ddl
        self._key = list(key)
        self._read_whole = read_whole
        self._state = state = _read_last_commit(output, name)
        if not state or state.get("generation", "") != output.generation:
            slot = slot or (f"xxhash64({', '.join(key)})" if key else "0")
            self._state = {"commit": state.get("commit", 0), "batch": None, "parts": []}
            self._state |= {
                "generation": output.generation,
                "definition": [ddl, self._key, slot],
            }
        self._slot = self._state["definition"][2]

    @classmethod
    def open(cls, output: Output, name: str) -> "BatchTable":
        """Open an existing table at its latest commit."""
        if not (state := _read_last_commit(output, name)):
            raise InputError(f"{output.folder} has no table {name}")
        return cls(output, name, *state["definition"])

    @property
    def next_batch(self) -> int:
        """The next batch ID, or 0 if no batch has been committed."""
        return 0 if self._state["batch"] is None else self._state["batch"] + 1

    @property
    def details(self) -> dict:
        """Metadata that the writer committed with the last batch."""
        return self._state.get("details", {})

    def has(self, batch: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self._state["batch"] is not None and batch <= self._state["batch"]

    def append(self, batch: int, rows: DataFrame, **details: object) -> None:
        """Append a batch of rows, unless it has already been committed."""
        self._add(batch, rows, self._state["parts"], self._read, details)

    def upsert(self, batch: int, rows: DataFrame, **details: object) -> None:
        """Upsert a batch, replacing existing rows with the same key."""
        self._add(batch, rows, self._state["parts"], self._newest, details)

    def replace(self, batch: int, rows: DataFrame, **details: object) -> None:
        """Overwrite the table with a batch."""
        self._add(batch, rows, [], self._read, details)

    def last_rows(self) -> DataFrame:
        """Return the rows of the last batch."""
        return _drop_internal_columns(self._read(self._state["parts"][-1:]))

    def rows(
        self, near: DataFrame | None = None, include_last: bool = True
    ) -> DataFrame:
        """Return the rows of all batches, optionally filtered to the slots present in ``near``.

        Callers that already have ``last_rows`` can skip that batch with ``include_last=False``.
        """
        parts = self._state["parts"]
        return _drop_internal_columns(
            self._read(parts if include_last else parts[:-1], near)
        )

    def current(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the slots present in ``near``."""
        base = self._state["parts"][:1]
        deltas = self._state["parts"][1:]
        if (
            near is not None
            or not 0 < sum(part[1] for part in deltas) <= skew.MAX_BROADCAST_ROWS
        ):
            return _drop_internal_columns(self._newest(base + deltas, near))
        changed_df = F.broadcast(
            self._read(deltas).select(F.struct(*self._key).alias("changed"))
        )
        unchanged_df = self._read(base).join(
            changed_df, F.struct(*self._key) == F.col("changed"), "anti"
        )
        return _drop_internal_columns(unchanged_df.unionByName(self._newest(deltas)))

    def _read(self, parts: Parts, near: DataFrame | None = None) -> DataFrame:
        reader = self._spark.read.schema(f"{self._ddl}, _slot bigint, _batch bigint")
        df = reader.parquet(*(f"{self._path}/{name}" for name, *_ in parts))
        if near is None or not parts:
            return df
        slots_df = near.selectExpr(f"bigint({self._slot}) AS _slot")
        return filter_by_slots(df, slots_df, [stats for _, *stats in parts])

    def _newest(self, parts: Parts, near: DataFrame | None = None) -> DataFrame:
        df = self._read(parts, near)
        row_num = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_batch"))
        )
        return (
            df.withColumn("age", row_num).filter("age = 1").drop("age")
            if parts[1:]
            else df
        )

    def _add(
        self,
        batch: int,
        rows: DataFrame,
        parts: Parts,
        merge_fn: Callable,
        details: dict,
    ) -> None:
        if self.has(batch):
            return
        for start in range(len(parts) - PARTS_PER_MERGE + 1):
            row_counts = [row_count for _, row_count, *_ in parts[start:]]
            if min(4, PARTS_PER_MERGE / 2) * max(row_counts) <= sum(row_counts):
                parts = [*parts[:start], self._write(merge_fn(parts[start:]))]
                break
        batch_df = rows.withColumns(
            {"_slot": F.expr(self._slot), "_batch": F.lit(batch)}
        )
        state = self._state | {
            "commit": self._state["commit"] + 1,
            "batch": batch,
            "parts": [*parts, self._write(batch_df.to(self._read([]).schema))],
            "details": details,
        }
        storage.write_json(
            self._spark, f"{self._path}/{COMMIT_FILES[state['commit'] % 2]}", state
        )
        self._state = state

    def _write(self, rows: DataFrame) -> Sequence:
        name = uuid.uuid4().hex
        rows = (
            rows.orderBy("_slot", *self._key)
            if self._key and not self._read_whole
            else rows
        )
        rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            f"{self._path}/{name}"
        )
        if self._read_whole:
            # Slot quantiles would split a lookup into several scans, none able to skip pages.
            return name, self._read([[name]]).count()
        row_count, quantiles = (
            self._read([[name]]).agg(F.count("*"), slot_quantiles()).first()
        )
        return name, row_count, *(quantiles or ())


def _read_last_commit(output: Output, name: str) -> dict:
    commits = (
        storage.read_json(output.spark, output.path(f"{name}/{file}"))
        for file in COMMIT_FILES
    )
    return max(commits, key=lambda commit: commit.get("commit", 0))


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop("_slot", "_batch")
