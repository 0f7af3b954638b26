"""Lossless CSV import and export of stored tables.

The dialect matches typical database exports: a header row, double quotes escaped by doubling,
LF record separators, an empty field for null and ``""`` for an empty string. Values may contain line
breaks, so files are not splittable (one task per file) and a large export should use multiple files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from runwatch.schemas import TABLES
from runwatch.session import configure_session

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trip exactly through `read_export`."""
    df.write.options(**_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT).csv(path)


def read_export(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a CSV export with the table's declared schema, failing on any header or value that does not match."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    strict_options = {
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        configure_session(spark)
        .read.schema(TABLES[table].ddl)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
    )
