"""Input table schemas. Business keys are strings, and timestamps are timezone-naive."""

from collections.abc import Mapping

Columns = Mapping[str, str]

INVOICE_LINES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "double",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}

CANCELLATION_PREFIX = "C"

# Filled with nulls when missing from a source. No valuation depends on these columns.
OPTIONAL_COLUMNS = frozenset({"stock_code", "description", "country"})

TABLES: Mapping[str, Columns] = {
    "invoice_lines": INVOICE_LINES,
    "invoice_feed": {
        "line_id": "bigint",
        "batch_no": "int",
        "posted_at": "timestamp_ntz",
        **{
            name: dtype
            for name, dtype in INVOICE_LINES.items()
            if name != "description"
        },
    },
    "invoice_export": {
        "record_id": "bigint",
        "file_name": "string",
        "raw_text": "string",
    },
    "campaign_contacts": {
        "contact_id": "bigint",
        "customer_id": "string",
        "sent_at": "timestamp_ntz",
        "channel": "string",
        "contact_cost": "double",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "model_id": "bigint",
        "customer_ref": "string",
        "frequency": "double",
        "recency": "double",
        "t_days": "double",
        "monetary": "double",
        "horizon_days": "int",
    },
    "stock_catalog": {"stock_code": "string", "unit_cost": "double"},
    "stored_models": {
        "model_id": "bigint",
        **dict.fromkeys(["r", "alpha", "a", "b", "p", "q", "v"], "double"),
    },
    "valuation_scenarios": {
        "scenario_id": "bigint",
        "margin": "double",
        "discount_rate": "double",
        "horizon_years": "int",
    },
    "segment_playbook": {
        "strategic_segment": "string",
        "next_action": "string",
        "budget_priority": "string",
        "strategy": "string",
    },
}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
