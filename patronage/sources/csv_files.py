"""Read and write RFC 4180 CSV files that round-trip losslessly.

By default, Spark trims whitespace, escapes with backslashes, truncates timestamps to milliseconds
and reads an empty ID as null. Each of these would merge or alter customer records.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# This Unicode noncharacter does not occur in text, so only unquoted empty fields are read as null.
UNUSED_NULL_MARKER = "\ufdd0"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that expects a header and supports multiline quoted fields."""
    return spark.read.format("csv").options(
        **CSV_OPTIONS, multiLine=True, nullValue=UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files, overwriting the directory at ``path``."""
    df.write.options(
        **CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n"
    ).csv(path, mode="overwrite")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV files that ``write_csv`` wrote to ``path``."""
    return csv_reader(spark).option("lineSep", "\n").schema(schema).load(path)
