"""Import tables from a database or its exports."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators.registry import unify_registries
from runwatch.schemas import TABLES
from runwatch.sources.exports import read_export
from runwatch.sources.store import StateStore, replace
from runwatch.sources.tables import load_table

# Tables that require a unique, non-null key.
UNIQUE_KEY_TABLES = ("runs", "product_config")
# Substrings of Spark errors raised when a header, record or value does not match the schema.
_SCHEMA_ERROR_MARKERS = (
    "CSV header",
    "MALFORMED_CSV_RECORD",
    "MALFORMED_RECORD_IN_PARSING",
    "CAST_INVALID_INPUT",
)


class LoadValidationError(ValueError):
    """Raised when a source violates its target table's schema or key constraint. No data is loaded."""


def load_exports(store: StateStore, exports: Mapping[str, str]) -> None:
    """Overwrite each named table with the CSV export at the given path."""
    load_tables(
        store,
        {
            table: read_export(store.spark, table, path)
            for table, path in exports.items()
        },
    )


def load_tables(store: StateStore, sources: Mapping[str, DataFrame]) -> None:
    """Overwrite the named tables atomically and idempotently. Nothing is loaded if any source fails validation."""
    try:
        for table in sources.keys() & UNIQUE_KEY_TABLES:
            _require_unique_key(table, sources[table])
        store.commit("load", [replace(table, df) for table, df in sources.items()])
    except (Py4JJavaError, PySparkException) as error:
        if any(marker in str(error) for marker in _SCHEMA_ERROR_MARKERS):
            raise LoadValidationError(
                f"A source among {sorted(sources)} does not fit its declared columns."
            ) from error
        raise


def import_registries(
    store: StateStore,
    exports: Mapping[str, str],
    column_mapping: Mapping[str, str],
    job_type_mapping: Mapping[str, str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the registries with another installation's exports, keyed by platform.

    ``column_mapping`` maps source column names to target names; other columns, such as credentials, are never read.
    ``job_type_mapping`` maps source job types, ignoring case and trailing spaces. Unmapped types are kept as is and
    would leave their jobs unmonitored, so the ``unmapped_job_types`` table records the row count for each.

    Returns the unified registry with an ``unmapped`` flag.
    """
    normalized_type = F.lower(F.rtrim("job_type"))
    cases = (
        F.when(normalized_type == source_type.lower().rstrip(" "), target_type)
        for source_type, target_type in job_type_mapping.items()
    )
    mapped_type = F.coalesce(*cases, F.lit(None).cast("string"))
    job_type_columns = {
        "job_type": F.coalesce(mapped_type, "job_type"),
        "unmapped": mapped_type.isNull(),
    }
    registries = {
        platform: load_table(
            store.spark, f"{platform}_registry", location, fmt, options, column_mapping
        ).withColumns(job_type_columns)
        for platform, location in exports.items()
    }
    unmapped = (
        unify_registries(registries).filter("unmapped").groupBy("platform", "job_type")
    )
    changes = [
        replace(f"{platform}_registry", df) for platform, df in registries.items()
    ]
    report_change = replace(
        "unmapped_job_types", unmapped.agg(F.count("*").alias("row_count"))
    )
    written = store.commit("import-registries", [*changes, report_change])
    return unify_registries(
        {platform: written[f"{platform}_registry"] for platform in registries}
    )


def _require_unique_key(table: str, df: DataFrame) -> None:
    (key,) = TABLES[table].key
    violation = (
        df.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1)).first()
    )
    if violation:
        raise LoadValidationError(
            f"{table}.{key} must be present and unique: {violation['count']} rows have {violation[key]!r}."
        )
