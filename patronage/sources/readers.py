"""Readers that enforce each source's declared schema before processing starts.

A source is a data directory that stores each table as ``<name>.parquet``, ``<name>.csv`` or
``<name>.orc``, either a single file or a directory of files. Jobs that need only invoice lines also
accept their location directly.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import InputError
from patronage.settings import DEFAULTS, ColumnMapping, Settings
from patronage.sources import storage
from patronage.sources.csv_files import csv_reader
from patronage.sources.schemas import (
    CANCELLATION_PREFIX,
    INVOICE_LINES,
    OPTIONAL_COLUMNS,
    TABLES,
    Columns,
    ddl,
)

FILE_FORMATS = ("parquet", "csv", "orc")

# 'flat_csv' assumes that no field contains a line break, which makes large files splittable.
FORMATS = (*FILE_FORMATS, "flat_csv", "table")

MONTH_FIRST_FORMAT = "M/d/yyyy H:mm[:ss]"


def read_invoice_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the source's invoice lines and conform them to the declared schema."""
    raw_df = _read_source(
        spark, *locate_invoice_lines(spark, source, settings.source_format)
    )
    if settings.mapping:
        return as_invoice_lines(raw_df, settings.mapping)
    return _conform_to_schema(raw_df, INVOICE_LINES)


def locate_invoice_lines(
    spark: SparkSession, source: str, source_format: str | None = None
) -> tuple[str, str]:
    """Return the location and format of the source's invoice lines."""
    if source_format:
        return source, source_format
    suffixes = source.rstrip("/").rpartition("/")[2].lower().split(".")[1:]
    for file_format in FILE_FORMATS:
        if file_format in suffixes:
            return source, file_format
    return locate_table(spark, source, "invoice_lines")


def locate_table(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    """Return the path and format of the named table in a data directory."""
    for file_format in FILE_FORMATS:
        if storage.exists(spark, path := f"{source}/{name}.{file_format}"):
            return path, file_format
    raise InputError(f"{source} has no table {name} ({', '.join(FILE_FORMATS)})")


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the source is a data directory containing the named table."""
    return any(
        storage.exists(spark, f"{source}/{name}.{suffix}") for suffix in FILE_FORMATS
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a data directory and conform it to its declared schema."""
    return _conform_to_schema(read_raw_table(spark, source, name), TABLES[name])


def read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, e.g. to apply a column mapping afterwards."""
    return _read_source(spark, *locate_table(spark, source, name))


def read_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from a Parquet table written by an upstream job."""
    df = _read_source(spark, path, "parquet")
    if missing := [name for name in columns if name not in df.columns]:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*columns)


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table from a data directory as a streaming file source."""
    path, file_format = locate_table(spark, source, name)
    if file_format != "parquet":
        raise InputError(f"cannot stream {path}: only Parquet tables are streamed")
    if not storage.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{source}/{{{name}}}.parquet"
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(ddl(TABLES[name])).parquet(path)


def as_invoice_lines(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Map ``df`` to the invoice line schema, prefixing the invoice numbers of cancelled rows."""
    try:
        columns = _resolve_columns(df, INVOICE_LINES, mapping.columns)
        if mapping.cancelled:
            prefixed = F.concat_ws(
                "", F.lit(CANCELLATION_PREFIX), columns["invoice_no"]
            )
            invoice_no = F.when(F.expr(mapping.cancelled), prefixed).otherwise(
                columns["invoice_no"]
            )
            columns["invoice_no"] = invoice_no.alias("invoice_no")
        return df.select(*columns.values())
    except AnalysisException as error:
        raise InputError(
            f"the column mapping does not fit: {error.getMessage()}"
        ) from error


def _read_source(spark: SparkSession, location: str, source_format: str) -> DataFrame:
    if source_format not in FORMATS:
        raise InputError(
            f"unknown format {source_format!r}; use one of {', '.join(FORMATS)}"
        )
    try:
        if source_format == "table":
            return spark.table(location)
        if source_format in ("csv", "flat_csv"):
            return csv_reader(spark).load(location, multiLine=source_format == "csv")
        return spark.read.load(location, source_format)
    except AnalysisException as error:
        raise InputError(f"cannot read {location}: {error.getMessage()}") from error


def _conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    if set(schema.items()) <= set(df.dtypes):
        return df.select(*schema)
    return df.select(*_resolve_columns(df, schema, {}).values())


def _resolve_columns(
    df: DataFrame, schema: Columns, mapping: Mapping[str, str]
) -> dict[str, Column]:
    """Build a typed expression over ``df`` for each column in ``schema``."""
    if unknown := sorted(set(mapping) - set(schema)):
        raise InputError(f"the mapping names unknown columns: {', '.join(unknown)}")
    source_cols = {_normalize_name(name): f"`{name}`" for name in df.columns}
    source_exprs = {
        name: mapping.get(name) or source_cols.get(_normalize_name(name))
        for name in schema
    }
    if missing := [
        name
        for name in schema
        if not source_exprs[name] and name not in OPTIONAL_COLUMNS
    ]:
        raise InputError(
            f"required columns are missing or unmapped: {', '.join(missing)}"
        )

    columns = [F.expr(expr or "NULL") for expr in source_exprs.values()]
    source_types = [dtype for _, dtype in df.select(*columns).dtypes]
    return {
        name: _cast_column(column, name, source_type, target_type).alias(name)
        for (name, target_type), column, source_type in zip(
            schema.items(), columns, source_types, strict=True
        )
    }


def _normalize_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def _cast_column(
    column: Column, name: str, source_type: str, target_type: str
) -> Column:
    """Cast to ``target_type``. When parsing strings, blanks become null and invalid values raise."""
    if source_type != "string" or target_type == "string":
        return column.cast(target_type)
    parsed = column.try_cast(target_type)
    if target_type == "timestamp_ntz":
        month_first = F.to_timestamp_ntz(column, F.lit(MONTH_FIRST_FORMAT))
        parsed = F.when(column.contains("/"), month_first).otherwise(parsed)
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), column))
    return F.when(F.trim(column) != "", F.coalesce(parsed, parse_error))
