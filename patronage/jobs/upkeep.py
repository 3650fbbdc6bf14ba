"""Jobs that keep stored summaries, predictions and snapshots up to date with new sales."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.basics import constant_array, is_in_literals
from patronage.jobs.ledger import CustomerLedger, init_from_history
from patronage.operators.cleaning import deduplicate_feed
from patronage.operators.historical import with_simple_clv
from patronage.operators.history import build_monthly_snapshots
from patronage.operators.segments import (
    RFM_COLUMNS,
    with_simple_and_model_clv,
    with_segment,
)
from patronage.operators.summary import build_latest_summary
from patronage.operators.totals import split_before_after_totals
from patronage.plans.base import CustomerBase
from patronage.runtime import run_concurrently, materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.batch_table import BatchTable
from patronage.sources.fingerprint import build_new_files_filter, input_fingerprint
from patronage.sources.output import Output
from patronage.sources.readers import locate_table, read_table

JOURNAL_SCHEMA = (
    "line_id bigint, batch_no int, batch bigint, customer_id string, invoice_no string, "
    "invoice_date timestamp_ntz, order_revenue double"
)
# Cluster lines by batch, then sort by line ID within each batch.
BATCH_LINE_SORT_KEY = f"shiftleft(bigint(batch_no), 32) + pmod(line_id, {1 << 32})"
PREDICTIONS_SCHEMA = (
    "customer_id string, simple_clv_npv double, bgnbd_clv double, prob_alive double, "
    "strategic_segment string, previous_clv double, previous_segment string, change_kind string"
)


def upsert_customer_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    through_batch: int | None = None,
) -> DataFrame:
    """Upsert feed batches into the stored customer table and return the latest summary.

    The history is read on the first run and reloaded only if its files change. Batches are merged
    in ascending order; those after ``through_batch`` are deferred to a later run. For a batch that
    is already merged, only late-arriving lines are added. Fully merged feed files are not read
    again.
    """
    read_settings = Settings(
        source_format=settings.source_format, mapping=settings.mapping
    )
    output_dir, history = init_from_history(
        "upsert_customer_summary", spark, source, read_settings, output
    )
    journal = BatchTable(
        output_dir, "lines", JOURNAL_SCHEMA, ["line_id"], BATCH_LINE_SORT_KEY
    )
    merged_files = journal.details.get("files")
    is_new_file, files = build_new_files_filter(
        spark, locate_table(spark, source, "invoice_feed")[0], merged_files
    )
    feed_df = read_table(spark, source, "invoice_feed").filter(is_new_file)
    if through_batch is not None:
        feed_df = feed_df.filter(F.col("batch_no") <= through_batch)
        files = merged_files
    ledger = CustomerLedger(output_dir, history)

    def merge_pending_batches() -> None:
        if journal.details:
            ledger.merge(journal.last_rows(), journal.details["batches"])

    merge_pending_batches()
    _append_new_lines(feed_df, journal, files)
    merge_pending_batches()
    summary_df, _ = build_latest_summary(ledger.totals(), "last_batch_no")
    return summary_df


def refresh_clv_predictions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Rescore all customers with the feed's sales and update the stored predictions.

    Each row includes the previous values, computed from the history alone, and a change kind of
    'new', 'moved' or 'same'. The refresh is idempotent, and after any change to the input or
    settings the table matches a full rebuild.
    """
    output_dir = Output(spark, output).reserved_for("refresh_clv_predictions")
    base = CustomerBase.read(spark, source, settings)
    feed_df = deduplicate_feed(read_table(spark, source, "invoice_feed"))
    table = BatchTable(
        output_dir, "predictions", PREDICTIONS_SCHEMA, ["customer_id"], read_whole=True
    )
    history_fingerprint = input_fingerprint(spark, source, settings)
    full_fingerprint = input_fingerprint(spark, source, settings, "invoice_feed")
    if table.details.get("with_feed") != full_fingerprint:
        before_after_totals = split_before_after_totals(base.clean, feed_df)
        previous_df, current_df = run_concurrently(
            spark,
            [partial(_predict, totals, settings) for totals in before_after_totals],
        )
        if table.details.get("history") != history_fingerprint:
            table.replace(
                table.next_batch,
                _with_change_kind(previous_df, previous_df.limit(0)),
                history=history_fingerprint,
            )
        # Every customer is rescored, so the merged rows overwrite the whole table.
        merged_df = _with_change_kind(current_df, previous_df)
        table.replace(
            table.next_batch,
            merged_df,
            history=history_fingerprint,
            with_feed=full_fingerprint,
        )
    return table.current()


def monthly_customer_snapshots(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write every customer's summary and historical CLV as of the start of each month.

    The output is partitioned by month. If ``month`` is given, only that partition is rebuilt.
    """
    output_dir = Output(spark, output)
    base = CustomerBase.read(spark, source, settings)
    snapshots_df = with_simple_clv(
        build_monthly_snapshots(base.clean, base.periods), settings.terms
    ).select("snapshot_date", "customer_id", "n_orders", *RFM_COLUMNS, "simple_clv_npv")
    if month is None:
        return output_dir.write_table(
            "snapshots", snapshots_df, partition_by="snapshot_date"
        )
    month_start = month.replace(day=1)
    partition_df = snapshots_df.filter(F.col("snapshot_date") == month_start).drop(
        "snapshot_date"
    )
    output_dir.write_table(f"snapshots/snapshot_date={month_start}", partition_df)
    return output_dir.read_table("snapshots").select(*snapshots_df.columns)


def _append_new_lines(
    feed_df: DataFrame, journal: BatchTable, files: list | None
) -> None:
    """Append new lines to the journal, one batch per ``batch_no`` whose digest has changed.

    Only lines from previously seen batches are looked up, and each lookup reads just the page
    containing that line.
    """
    digest = F.concat_ws(
        " ", F.count("*"), F.sum(F.xxhash64("line_id").cast("decimal(38)"))
    )
    digests = dict(
        feed_df.groupBy(F.col("batch_no").cast("string")).agg(digest).collect()
    )
    stored_digests = journal.details.get("digests", {})
    if not (
        changed_batch_nos := sorted(
            int(batch_no) for batch_no, _ in digests.items() - stored_digests.items()
        )
    ):
        return
    batch_ids = [
        journal.next_batch + offset for offset in range(len(changed_batch_nos))
    ]
    lines_df = deduplicate_feed(
        feed_df.filter(is_in_literals("batch_no", changed_batch_nos))
    )
    is_existing_batch = is_in_literals(
        "batch_no",
        (batch_no for batch_no in changed_batch_nos if str(batch_no) in stored_digests),
    )
    existing_df = journal.rows(near=feed_df.filter(is_existing_batch))
    offset = (
        F.array_position(constant_array(changed_batch_nos, "int"), F.col("batch_no"))
        - 1
    )
    new_lines_df = lines_df.join(existing_df, "line_id", "left_anti").withColumn(
        "batch", offset + batch_ids[0]
    )
    journal.append(
        batch_ids[-1],
        new_lines_df,
        batches=batch_ids,
        digests=stored_digests | digests,
        files=files,
    )


def _predict(totals: DataFrame, settings: Settings) -> DataFrame:
    summary_df, _ = build_latest_summary(totals)
    clv_df = with_simple_and_model_clv(summary_df, settings.models, settings.terms)
    return with_segment(
        materialise(
            clv_df.select("customer_id", "simple_clv_npv", "bgnbd_clv", "prob_alive")
        )
    )


def _with_change_kind(predictions_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    previous_df = baseline_df.selectExpr(
        "customer_id",
        "bgnbd_clv AS previous_clv",
        "strategic_segment AS previous_segment",
    )
    change_kind = (
        F.when(F.isnull("previous_segment"), "new")
        .when(F.col("previous_segment") != F.col("strategic_segment"), "moved")
        .otherwise("same")
    )
    return predictions_df.join(previous_df, "customer_id", "left").withColumn(
        "change_kind", change_kind
    )
