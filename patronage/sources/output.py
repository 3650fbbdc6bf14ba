"""Job output directory. A job overwrites only its own named outputs."""

import logging
import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.errors import SettingsError
from patronage.runtime import run_concurrently, get_shared_dir
from patronage.sources import storage
from patronage.sources.csv_files import read_written_csv, write_csv

log = logging.getLogger(__name__)

JOB_METADATA_FILE = "_job.json"


class Output:
    """Job outputs under ``folder``, by default a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            folder
            or f"{get_shared_dir(spark).rstrip('/')}/patronage-{uuid.uuid4().hex}"
        )

    @property
    def basis(self) -> str:
        """Fingerprint of the inputs that initialized the stored state, if the job provided one."""
        return self._note.get("basis", "")

    @property
    def generation(self) -> str:
        """ID of the active state generation. State from other generations is ignored."""
        return self._note.get("generation", "")

    def reserved_for(self, job: str, fingerprint: str = "") -> "Output":
        """Reserve this directory for a stateful job, failing if another job already owns it.

        A non-empty ``fingerprint`` that differs from the stored one starts a new generation.
        """
        if (owner := self._note.get("job", job)) != job:
            raise SettingsError(
                f"{self.folder} holds the state of {owner}; choose another output"
            )
        if not self._note or fingerprint not in ("", self.basis):
            if self._note:
                log.warning(
                    "the input or settings of %s have changed; it starts again", job
                )
            self._note = {
                "job": job,
                "basis": fingerprint,
                "generation": fingerprint and uuid.uuid4().hex,
            }
            storage.write_json(self.spark, self.path(JOB_METADATA_FILE), self._note)
        return self

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an entire Parquet table and return a DataFrame that reads it back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a directory of CSV files, each with a header."""
        write_csv(df, self.path(name))

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a previously written directory of CSV files."""
        return read_written_csv(self.spark, self.path(name), schema)

    def report(self, name: str, sections: Mapping[str, DataFrame]) -> None:
        """Log small DataFrames as titled tables and write the same text to ``<name>.txt``."""
        tables = run_concurrently(
            self.spark, [section.toPandas for section in sections.values()]
        )
        text = "\n".join(
            f"{title}\n{table.to_string(index=False, float_format='{:,.4f}'.format)}\n"
            for title, table in zip(sections, tables, strict=True)
        )
        log.info("%s", text)
        storage.write_text(self.spark, self.path(f"{name}.txt"), text)

    @cached_property
    def _note(self) -> dict:
        return storage.read_json(self.spark, self.path(JOB_METADATA_FILE))
