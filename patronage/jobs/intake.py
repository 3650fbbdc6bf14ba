"""Ingestion jobs: load exports, quarantine invalid lines, and split into training and holdout."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import summarise_outcomes, find_unusable_lines
from patronage.operators.periods import with_period
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.batch_table import BatchTable
from patronage.sources.export_records import is_skipped, parse_records
from patronage.sources.output import Output
from patronage.sources.readers import read_invoice_lines, read_table
from patronage.sources.schemas import INVOICE_LINES, ddl

RECORD_KEY = ["record_id", "file_name"]
ACCEPTED_SCHEMA = (
    f"record_id bigint, file_name string, status string, {ddl(INVOICE_LINES)}"
)
QUARANTINE_SCHEMA = "record_id bigint, file_name string, status string, raw_text string"


def ingest_invoice_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw export records into typed lines, and quarantine malformed ones with a reason.

    A single parse populates both the 'accepted' and 'quarantine' tables. Previously ingested
    records are skipped; that check reads only the existing records for the files in this load.
    """
    output_dir = Output(spark, output).reserved_for("ingest_invoice_export")
    accepted_table, quarantine_table = (
        BatchTable(output_dir, name, schema, RECORD_KEY, slot="xxhash64(file_name)")
        for name, schema in (
            ("accepted", ACCEPTED_SCHEMA),
            ("quarantine", QUARANTINE_SCHEMA),
        )
    )

    def read_ingested(near: DataFrame | None = None) -> DataFrame:
        return accepted_table.rows(near).unionByName(
            quarantine_table.rows(near), allowMissingColumns=True
        )

    records = read_table(spark, source, "invoice_export")
    new_records = records.filter(~is_skipped()).join(
        read_ingested(near=records), RECORD_KEY, "left_anti"
    )
    parsed_df = materialise(parse_records(new_records))
    accepted_table.append(accepted_table.next_batch, parsed_df.filter("status = 'ok'"))
    quarantine_table.append(
        quarantine_table.next_batch, parsed_df.filter("status != 'ok'")
    )
    return read_ingested().drop("raw_text")


def cleaning_audit(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Quarantine invalid lines, and report the line count and amount excluded by each rule."""
    lines = read_invoice_lines(spark, source, settings)
    Output(spark, output).write_table("quarantined_lines", find_unusable_lines(lines))
    return summarise_outcomes(lines)


def temporal_split(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the cleaned lines partitioned by period (training or holdout), and return the table."""
    base = CustomerBase.read(spark, source, settings)
    lines = with_period(base.clean, base.periods).select(
        "period_name", "invoice_no", "customer_id", "invoice_date", "order_revenue"
    )
    return Output(spark, output).write_table(
        "split_lines", lines, partition_by="period_name"
    )
