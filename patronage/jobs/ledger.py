"""Persisted running totals per customer, updated incrementally without reprocessing old lines."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.errors import InputError
from patronage.operators.totals import (
    ORDER_KEY,
    TOTAL_AGGREGATIONS,
    aggregate_totals_to_date,
)
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise
from patronage.settings import Settings
from patronage.sources.batch_table import BatchTable
from patronage.sources.fingerprint import input_fingerprint
from patronage.sources.output import Output
from patronage.sources.readers import has_table
from patronage.sources.slots import ordered_slot_sql, serial_number_sql

# Feed and stream batch IDs start at 0.
HISTORY_BATCH = -1

INVOICE_KEY = ["customer_id", "invoice_no"]

# (key columns, slot expression) pairs. IDs are issued in ascending order, so recent ones are co-located.
BY_INVOICE = INVOICE_KEY, ordered_slot_sql(
    serial_number_sql("invoice_no"), *INVOICE_KEY
)
BY_CUSTOMER = ["customer_id"], ordered_slot_sql(
    serial_number_sql("customer_id"), "customer_id"
)

ORDERS_SCHEMA = (
    "customer_id string, invoice_no string, invoice_date timestamp_ntz, order_value double, "
    "batch bigint, batch_no int"
)
CUSTOMERS_SCHEMA = (
    "customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
    "n_orders bigint, order_count bigint, revenue double, latest_line timestamp_ntz, "
    "last_batch_no int"
)


def init_from_history(
    job_name: str,
    spark: SparkSession,
    source: str,
    settings: Settings,
    output: str | None,
) -> tuple[Output, CustomerBase | None]:
    """Reserve a job's output directory and return it with the history that bootstraps its state.

    If the history files or settings have changed since the last run, the job rebuilds its state
    from them and the current feed. If the history is no longer available, it is returned as None
    and the job resumes from its persisted state, which requires unchanged settings.
    """
    output_dir = Output(spark, output)
    settings_hash = hashlib.sha256(str(settings).encode()).hexdigest()
    if has_table(spark, source, "invoice_lines"):
        history = CustomerBase.read(spark, source, settings)
        fingerprint = f"{settings_hash} {input_fingerprint(spark, source, settings)}"
        return output_dir.reserved_for(job_name, fingerprint), history
    if not output_dir.reserved_for(job_name).basis.startswith(settings_hash):
        raise InputError(
            f"{job_name} needs the table invoice_lines to start under these settings"
        )
    return output_dir, None


def required(history: CustomerBase | None) -> CustomerBase:
    """Return the history for a job that is still bootstrapping, or raise if it is missing."""
    if history is None:
        raise InputError("the first start needs the table invoice_lines")
    return history


class CustomerLedger:
    """Maintains a table of customer totals and a table of the underlying orders.

    The orders table determines whether a late-arriving line creates an invoice, adds a timestamp
    to an existing one or only adds revenue. The customer table is committed last, so it is the
    source of truth for which batches have been merged.
    """

    def __init__(self, output: Output, history: CustomerBase | None) -> None:
        """Open the ledger in ``output``. ``history`` is read only to bootstrap a new ledger."""
        self._orders = BatchTable(output, "orders", ORDERS_SCHEMA, *BY_INVOICE)
        self._customers = BatchTable(
            output, "customers", CUSTOMERS_SCHEMA, *BY_CUSTOMER
        )
        if not self.has(HISTORY_BATCH):
            lines = required(history).clean.withColumn("batch", F.lit(HISTORY_BATCH))
            self._orders.append(HISTORY_BATCH, _orders(lines))
            totals = aggregate_totals_to_date(self._orders.last_rows(), "order_value")
            initial_totals = totals.selectExpr(
                "customer_id", "order_value.*", "int(NULL) last_batch_no"
            )
            self._customers.upsert(HISTORY_BATCH, initial_totals)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been merged."""
        return self._customers.has(batch_id)

    def has_lines_of(self, batch_id: int) -> bool:
        """Return whether the batch's orders are committed, so ``merge`` will not read its lines."""
        return self._orders.has(batch_id)

    def merge(self, clean_lines: DataFrame, batch_ids: Sequence[int]) -> None:
        """Merge lines batch by batch. Each line's ``batch`` must be in the ascending ``batch_ids``.

        After an interruption, retry with the same lines and batch IDs. Only the affected orders
        and customers are looked up, once for all batches.
        """
        if self.has(batch_ids[-1]):
            return
        self._orders.append(batch_ids[-1], _orders(clean_lines))
        new_orders = self._orders.last_rows()
        existing_orders = self._orders.rows(
            near=new_orders.filter("invoice_no IS NOT NULL")
        )
        deltas = materialise(
            _compute_batch_deltas(
                new_orders, existing_orders.filter(F.col("batch") < batch_ids[0])
            )
        )
        pending_ids = [batch_id for batch_id in batch_ids if not self.has(batch_id)]
        deltas = deltas.filter(F.col("batch") >= pending_ids[0])
        totals = materialise(
            _running_totals(deltas, self._customers.current(near=deltas))
        )
        for batch_id in pending_ids:
            self._customers.upsert(batch_id, totals.filter(F.col("batch") == batch_id))

    def totals(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return current totals; ``last_batch_no`` is the latest feed batch in a customer's orders.

        If ``lookup_keys`` is given, only the customers in it are guaranteed to be included.
        """
        return self._customers.current(lookup_keys)

    def last_changed(self) -> DataFrame:
        """Return the totals for customers with a line in the latest batch."""
        return self._customers.last_rows()


def _orders(clean_lines: DataFrame) -> DataFrame:
    """Aggregate invoice lines into orders within each batch.

    Lines with no invoice number only advance the as-of time, so they are collapsed into one row
    per customer with the latest timestamp.
    """
    batch_no = (
        F.col("batch_no")
        if "batch_no" in clean_lines.columns
        else F.lit(None).cast("int")
    )
    order_time = F.expr("nvl2(invoice_no, invoice_date, NULL) AS time")
    return (
        clean_lines.filter("invoice_date IS NOT NULL")
        .groupBy(*INVOICE_KEY, order_time, "batch")
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("order_revenue").alias("order_value"),
            F.max(batch_no).alias("batch_no"),
        )
    )


def _compute_batch_deltas(
    new_orders: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Compute per-customer deltas for each batch of ``new_orders``, given ``existing_orders``."""
    # Existing rows get a null batch, so they sort first. Only an order's or invoice's first row is new.
    invoice_window = Window.partitionBy(*INVOICE_KEY)
    previous_time = F.lag("invoice_date").over(
        invoice_window.orderBy("invoice_date", "batch")
    )
    first_row_flags = {
        "opens_order": ~F.equal_null("invoice_date", previous_time),
        "opens_invoice": F.row_number().over(invoice_window.orderBy("batch")) == 1,
    }
    invoice_filter = "FILTER (WHERE invoice_no IS NOT NULL)"
    return (
        new_orders.unionByName(
            existing_orders.select(*ORDER_KEY), allowMissingColumns=True
        )
        .withColumns(first_row_flags)
        .filter("batch IS NOT NULL")
        .groupBy("batch", "customer_id")
        .agg(
            F.expr(f"min(invoice_date) {invoice_filter} AS first_purchase"),
            F.expr(f"max(invoice_date) {invoice_filter} AS last_purchase"),
            F.expr(f"count_if(opens_invoice) {invoice_filter} AS n_orders"),
            F.expr(f"count_if(opens_order) {invoice_filter} AS order_count"),
            F.expr(f"sum(order_value) {invoice_filter} AS revenue"),
            F.expr(f"max(batch_no) {invoice_filter} AS last_batch_no"),
            F.expr("max(invoice_date) AS latest_line"),
        )
    )


def _running_totals(deltas: DataFrame, current_totals: DataFrame) -> DataFrame:
    """Compute each customer's cumulative totals after each batch.

    Rows from ``current_totals`` get a null batch, so they sort first.
    """
    aggregations = TOTAL_AGGREGATIONS | {"latest_line": "max", "last_batch_no": "max"}
    running_window = Window.partitionBy("customer_id").orderBy("batch")
    running_columns = {
        name: F.expr(f"{agg_fn}({name})").over(running_window)
        for name, agg_fn in aggregations.items()
    }
    combined_df = deltas.unionByName(current_totals, allowMissingColumns=True)
    return combined_df.withColumns(running_columns).filter("batch IS NOT NULL")
