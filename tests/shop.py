"""Builders for small test datasets. All customers, notes and malformed records are synthetic."""

import itertools
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronage.runtime import create_local_df
from patronage.settings import Models
from patronage.sources.export_records import HEADER
from patronage.sources.schemas import INVOICE_LINES, TABLES, ddl

NAN = math.nan
START = datetime(2024, 1, 1)
HISTORY_DAYS, FEED_DAYS = 120, 30
TRUE_MODELS = Models.of(r=0.8, alpha=30.0, a=0.6, b=2.5, p=4.0, q=3.0, v=200.0)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
ALL_TABLES = {
    **TABLES,
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_returnflag": "string",
    },
}
EDGE_CASE_IDS = (
    "",
    " ",
    "7",
    "07",
    "7 ",
    "7.0",
    'a,"b"',
    "two\nlines",
    "cr\rlf\r\n",
    "b\\",
    "é",
    "ミ😀",
)

EXPORT_TEXTS = (
    HEADER,
    None,
    "",
    "1,A,plain,2,2024-03-07 09:05:00,1.5,007,Here",
    "1,A,plain,2,2024-03-07 09:05:00,1.5,007,Here",
    '2,A,"says ""hi"", twice\nover",-1,3/7/2024 9:05,0.25," 7 ",',
    'C3,"",back\\,"3",03/10/2024 02:30,"",,""',
    ",,,,,,,",
    "4,A,short",
    "4,A,long,1,2024-03-07 09:05:00,1,7,Here,extra",
    '4,A,"open,1,2024-03-07 09:05:00,1,7,Here',
    '4,A,6" nail,1,2024-03-07 09:05:00,1,7,Here',
    "5,A,x,NaN,2024-03-07 09:05:00,1,7,Here",
    '5,A,x,1,not a date,"1,5",7,Here',
    "6,A,x,1,2024-02-30 09:05:00,1,7,Here",
    "6,A,x,1,13/1/2024 9:05,1,7,Here",
)


def line(
    invoice_no, customer_id, timestamp, quantity=1.0, unit_price=10.0, **extra_fields
) -> dict:
    """Build an invoice line. ``timestamp`` is a datetime, ISO string, days since START or None."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    elif isinstance(timestamp, int | float):
        timestamp = START + timedelta(days=timestamp)
    base_fields = {
        "invoice_no": invoice_no,
        "customer_id": customer_id,
        "invoice_date": timestamp,
    }
    return base_fields | {"quantity": quantity, "unit_price": unit_price} | extra_fields


def lines_table(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of invoice lines with the full declared schema."""
    rows = [[record.get(name) for name in INVOICE_LINES] for record in lines]
    return create_local_df(spark, rows, ddl(INVOICE_LINES))


def write_table(
    data_dir: Path, name: str, rows: Iterable[dict | Sequence], part: int = 0
) -> None:
    """Write one Parquet part file for a table under ``data_dir``."""
    columns = ALL_TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


def write_shop(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table under ``data_dir``; omitted tables are written empty."""
    for name in ALL_TABLES:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_shop(seed: int = 0) -> dict[str, list]:
    """Generate a dataset with a skewed customer key, varied dirty data and boundary timestamps.

    Most timestamps are within a microsecond of midnight, to hit the split date, month starts, week
    ends and the daylight saving transition. Prices are multiples of 0.25, so their sums are exact.
    """
    rng = random.Random(seed)
    customers = [*EDGE_CASE_IDS, *map(str, range(100, 160))]
    history = [line("1", "100", 0), line(None, "101", HISTORY_DAYS)]
    history += _lines(rng, customers, 400, range(1, HISTORY_DAYS))
    feed_customers = [*customers[::2], "new", "newer"]
    feed_lines = _lines(rng, feed_customers, 90, range(100, HISTORY_DAYS + FEED_DAYS))
    return {
        "invoice_lines": history,
        "invoice_feed": _make_feed(rng, feed_lines + rng.sample(history, 30)),
        "campaign_contacts": _make_contacts(
            rng, [*customers, *["big"] * 30, "stranger", None]
        ),
        "invoice_export": [
            (i, f"till{i % 3}.csv", text) for i, text in enumerate(EXPORT_TEXTS)
        ],
        "scoring_requests": _make_requests(rng),
        "stock_catalog": [("A", 1.0), ("B", 400.0), ("a", None), ("é", NAN)],
        "stored_models": [
            (1, 0.7, 48.0, 0.5, 2.2, 5.0, 3.5, 430.0),
            (2, 1.0, 50.0, 1.0, 3.0, 4.0, 1.0, 400.0),
            (3, 0.75, 64.0, 0.5, 0.5, 2.0, 0.3, 450.0),
            (4, 0.85, 58.0, 0.06, 0.32, None, 2.0, 3.5),
            (5, 0.9, 0.0, -0.2, NAN, 4.0, 3.0, 300.0),
        ],
        "valuation_scenarios": [
            (1, 0.4, 0.1, 3),
            (2, 0.25, 0.1, 3),
            (3, 0.5, 0.0, 1),
            (4, 0.5, 0.0, 1),
            (5, 0.3, 0.9, 6),
            (6, NAN, 0.1, 3),
            (7, 0.4, NAN, 3),
            (8, 0.4, -0.1, None),
        ],
        "segment_playbook": [
            ("Champions", "keep", "HIGH", "Call."),
            ("dormant", "no", "LOW", ""),
        ],
        "orders": [
            (key, rng.choice([None, *range(20)]), _random_time(rng, range(300)))
            for key in range(100)
        ],
        "lineitem": [
            (rng.randrange(110), rng.choice([1.0, 2.0, 4.0, 0.0, None]), price, flag)
            for price in [*range(1, 70), -1.0, NAN, math.inf]
            for flag in ("R", "N", "r", None)
        ],
    }


def make_realistic_shop(num_customers: int, seed: int = 0) -> dict[str, list]:
    """Extend the edge-case dataset with a year of purchases and churn drawn from ``TRUE_MODELS``."""
    rng = random.Random(seed)
    tables = make_edge_case_shop(seed)
    (r, alpha, a, b), (p, q, v) = TRUE_MODELS
    for customer_no in range(num_customers):
        purchase_rate = rng.gammavariate(r, 1 / alpha)
        dropout_prob = rng.betavariate(a, b)
        spend_inverse_scale = rng.gammavariate(q, 1 / v)
        day = rng.uniform(0, 250)
        country = rng.choice(
            ["Here"] * 12 + ["here", "Ünder", None] * 2 + [f"Isle {customer_no % 7}"]
        )
        for order_no in itertools.count():
            amount = rng.gammavariate(p, 1 / spend_inverse_scale)
            sale = line(
                f"{customer_no}-{order_no}",
                f"lifelike {customer_no}",
                day,
                1.0,
                amount,
                country=country,
            )
            tables["invoice_lines"].append(sale)
            day += rng.expovariate(purchase_rate)
            if day > 365 or (order_no and rng.random() < dropout_prob):
                break
    return tables


def _random_time(rng: random.Random, days: range) -> datetime:
    offset_us = rng.choice([0, 0, 0, 1, -1, 9_000_000_000])
    return START + timedelta(days=rng.choice(days), microseconds=offset_us)


def _lines(
    rng: random.Random, customers: list[str], num_invoices: int, days: range
) -> list[dict]:
    lines = []
    for _ in range(num_invoices):
        customer_id = "big" if rng.random() < 0.35 else rng.choice(customers)
        invoice_no = rng.choice([""] * 9 + ["C", "C", "c", " C"]) + str(
            rng.randrange(900)
        )
        timestamp = _random_time(rng, days)
        for _ in range(rng.randint(1, 4)):
            record = line(
                invoice_no,
                customer_id,
                timestamp if rng.random() < 0.9 else _random_time(rng, days),
                quantity=rng.choice([1.0, 2.0, 0.5, 12.0] * 6 + [0.0, -3.0, NAN]),
                unit_price=rng.choice(
                    [rng.randrange(1, 900) / 4] * 20 + [0.0, -1.0, NAN]
                ),
                stock_code=rng.choice(["A", "B", "a", "é", "unlisted"]),
                description=rng.choice(
                    ["", "plain", 'a "note",\nin two lines', "long " * 500]
                ),
                country=rng.choice(["Here", "Here", "here", " There", "Ünder"]),
            )
            if rng.random() < 0.15:
                record[rng.choice(list(record))] = None
            lines += [record] * rng.choice([1] * 9 + [3])
    return lines


def _make_feed(rng: random.Random, lines: list[dict]) -> list[dict]:
    posted = [
        record
        | {
            "line_id": line_id,
            "batch_no": rng.choice([1, 2, 10]),
            "posted_at": (record["invoice_date"] or START)
            + (_random_time(rng, range(3)) - START),
        }
        for line_id, record in enumerate(lines)
    ]
    delivered = posted + rng.sample(posted, 40)
    rng.shuffle(delivered)
    return delivered


def _make_contacts(rng: random.Random, recipients: list[str | None]) -> list[tuple]:
    contacts = [
        (
            contact_id,
            rng.choice(recipients),
            (
                _random_time(rng, range(85, HISTORY_DAYS + FEED_DAYS))
                if contact_id % 30
                else None
            ),
            rng.choice(["email", "sms", None]),
            rng.choice([0.25, 2.0, None, NAN]),
        )
        for contact_id in range(500)
    ]
    return contacts + rng.sample(contacts, 40)


def _make_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            request_id,
            rng.choice([1, 2, 3] * 4 + [4, 5, 99, None]),
            rng.choice(["P-1", "P-2", None]),
            rng.choice([0.0, 0.0, 1.0, 7.0, 30_000.0] * 4 + [-1.0, 2.5, NAN]),
            rng.choice([0.0, 0.0, 20.5, 40.0] * 4 + [-1.0, 900.0, None]),
            rng.choice([40.0, 365.25] * 6 + [0.0]),
            rng.choice([12.5, 800.0] * 6 + [0.0, NAN]),
            rng.choice([0, 90, 90, 45, 1080, None, -30]),
        )
        for request_id in range(300)
    ]
    return requests + rng.sample(requests, 10)
