"""Strict parsing and validation of raw export records.

Spark's CSV parser repairs malformed quoting and accepts ``NaN`` or ``1e3`` as numbers. Invalid
records must be rejected individually with a reason, so they are validated with regexes instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.schemas import INVOICE_LINES

HEADER = ",".join(INVOICE_LINES)
ERROR_STATUSES = ("bad_shape", "bad_number", "bad_date")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
YEAR_FIRST_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)
MONTH_FIRST_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)


def is_skipped() -> Column:
    """Return a predicate that matches blank and header records."""
    return F.isnull("raw_text") | F.col("raw_text").isin("", HEADER)


def parse_records(records: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed invoice line columns, which are null unless it is 'ok'.

    Blank and header records are 'skipped'. Invalid records get the first matching status in
    ``ERROR_STATUSES``.
    """
    text, fields = F.col("raw_text"), F.col("fields")
    is_well_formed = (F.size(fields) == len(INVOICE_LINES)) & (
        F.array_join(fields, ",") == text
    )
    bad_number = ~F.col("quantity").rlike(NUMBER_PATTERN) | ~F.col("unit_price").rlike(
        NUMBER_PATTERN
    )
    status = (
        F.when(is_skipped(), "skipped")
        .when(~is_well_formed, "bad_shape")
        .when(bad_number, "bad_number")
        .when(F.isnotnull("invoice_date") & F.isnull("keyed_at"), "bad_date")
        .otherwise("ok")
    )
    typed_cols = {
        name: F.col(name).try_cast(dtype) for name, dtype in INVOICE_LINES.items()
    }
    typed_cols["invoice_date"] = F.col("keyed_at")
    is_valid = F.col("status") == "ok"

    # Each match is anchored to the previous one, so extraction stops at the first malformed field.
    leading_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
    )
    return (
        records.withColumn("fields", leading_fields)
        .withColumns(
            {name: _unquote(F.get(fields, i)) for i, name in enumerate(INVOICE_LINES)}
        )
        .withColumn("keyed_at", _parse_timestamp(F.col("invoice_date")))
        .withColumn("status", status)
        .select(
            *records.columns,
            "status",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in typed_cols.items()
            ),
        )
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _parse_timestamp(text: Column) -> Column:
    reordered = F.regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2 $4")
    normalized = F.when(text.rlike(YEAR_FIRST_PATTERN), text).when(
        text.rlike(MONTH_FIRST_PATTERN), reordered
    )
    return normalized.try_cast("timestamp_ntz")
