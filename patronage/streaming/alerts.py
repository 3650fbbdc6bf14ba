"""Timer-based churn alerts that rescore only the affected customers as event time advances.

Without new purchases, a customer's P(alive) decreases daily, and the day it reaches 0.5 can be
computed in advance. Each monitored customer has a timer for that day in a table sorted by due time.
A batch rescores only the customers it contains and those whose timers expire.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.clock import instant, minute_number
from patronage.functions.purchases import prob_alive, days_until_prob_alive
from patronage.jobs.ledger import (
    BY_CUSTOMER,
    CUSTOMERS_SCHEMA,
    HISTORY_BATCH,
    CustomerLedger,
)
from patronage.operators.summary import with_rfm
from patronage.runtime import materialise
from patronage.settings import ALIVE_PROBABILITY_THRESHOLD, PurchaseModel
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output

WATCHLIST_SCHEMA = "customer_id string, prob_before double"
TIMERS_SCHEMA = "customer_id string, due bigint"
ALERTS_SCHEMA = f"{CUSTOMERS_SCHEMA}, prob_before double, is_open boolean"
MINUTES_PER_DAY = 24 * 60
NEVER_DAYS = 10**9


class ChurnMonitor:
    """Monitors the ``ledger`` customers who were likely active at the end of the historical data.

    Event time is the latest clean line timestamp across all customers. The alerts table is
    committed last.
    """

    def __init__(
        self, output: Output, ledger: CustomerLedger, model: PurchaseModel
    ) -> None:
        self._ledger, self._model = ledger, model
        self._watched = BatchTable(output, "watched", WATCHLIST_SCHEMA, *BY_CUSTOMER)
        self._timers = BatchTable(
            output, "timers", TIMERS_SCHEMA, ["due", "customer_id"], slot="due"
        )
        self._alerts = BatchTable(output, "alerts", ALERTS_SCHEMA, *BY_CUSTOMER)
        if not self._alerts.has(HISTORY_BATCH):
            (as_of,) = ledger.totals().agg(F.max("latest_line")).first()
            active = self._judged(ledger.totals(), as_of).filter(
                "t_days > 0 AND NOT is_open"
            )
            self._watched.append(
                HISTORY_BATCH, active.withColumnRenamed("prob_now", "prob_before")
            )
            self._timers.append(HISTORY_BATCH, self._with_timers(active))
            self._alerts.upsert(HISTORY_BATCH, self._alerts.rows(), clock=as_of)

    def advance(self, batch_id: int) -> None:
        """Open and resolve alerts for the batch most recently merged into the ledger."""
        if self._alerts.has(batch_id):
            return
        buyers = self._ledger.last_changed()
        previous_as_of = instant(self._alerts.details["clock"])
        (as_of,) = buyers.agg(F.greatest(F.max("latest_line"), previous_as_of)).first()
        is_expired = F.col("due").between(
            minute_number(previous_as_of), minute_number(instant(as_of))
        )
        expired_timers = self._timers.rows().filter(is_expired)
        affected = expired_timers.select("customer_id").union(
            buyers.select("customer_id")
        )
        monitored = self._ledger.totals(affected).join(
            self._watched.current(affected), "customer_id"
        )
        scored = materialise(self._judged(monitored, as_of))
        active = scored.filter("NOT is_open")
        churned = scored.filter("is_open")
        self._timers.append(batch_id, self._with_timers(active))
        existing_alerts = self._alerts.current(buyers).filter("is_open")
        resolved = active.join(existing_alerts, "customer_id", "left_semi")
        self._alerts.upsert(batch_id, churned.unionByName(resolved), clock=as_of)

    def open_alerts(self) -> DataFrame:
        """Return the likely churned customers, with P(alive) as of the latest event time."""
        alerts = self._alerts.current().filter("is_open")
        scored = self._judged(alerts, self._alerts.details["clock"])
        return scored.select(
            "customer_id", "last_purchase", "frequency", "prob_before", "prob_now"
        )

    def _judged(self, totals: DataFrame, as_of: datetime | str | None) -> DataFrame:
        p_alive = prob_alive(self._model)
        score_cols = {
            "prob_now": p_alive,
            "is_open": p_alive <= ALIVE_PROBABILITY_THRESHOLD,
        }
        return with_rfm(totals, instant(as_of)).withColumns(score_cols)

    def _with_timers(self, active: DataFrame) -> DataFrame:
        """Add a ``due`` time for repeat buyers; one-time buyers never churn under the model.

        A timer may fire a day early, in which case it is rescheduled.
        """
        churn_day = F.col("recency") + days_until_prob_alive(
            self._model, ALIVE_PROBABILITY_THRESHOLD
        )
        due_day = F.greatest(
            F.floor(F.least(churn_day, F.lit(NEVER_DAYS))), F.col("t_days") + 1
        )
        due_minute = minute_number("first_purchase") + due_day * MINUTES_PER_DAY
        return active.filter("frequency > 0").withColumn("due", due_minute)
