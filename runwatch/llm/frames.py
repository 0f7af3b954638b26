"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct expression into top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, fields)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even inside a lambda or a pushed-down filter."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and orders documents. It is never null, so it is safe to use as a join key."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    )


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add derived columns. ``findings`` must be unique on its ``doc`` key.

    ``fields`` maps the matching row (null for an unmatched document) to a struct of the new columns.
    """
    key_col = unique_column_name(docs, "doc")
    finding_col = unique_column_name(docs, "found")
    nested = findings.select(
        F.col("doc").alias(key_col),
        F.struct(*findings.drop("doc").columns).alias(finding_col),
    )
    joined = docs.withColumn(key_col, key).join(nested, key_col, "left")
    return with_fields(joined, fields(F.col(finding_col))).drop(key_col, finding_col)


class SaltedGroups:
    """Aggregate rows by key and join the result back to them, using salting to handle key skew.

    The number of salts equals the number of shuffle partitions. Each key's summary uses partial aggregation and
    records which salts occur. It is replicated only to those salts: once for a rare key, to every task for a hot key.
    """

    def __init__(self, df: DataFrame, key: str, spread_by: str):
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._key = key
        self._rows = df.withColumn(
            "salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
        )

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Return one row per key, with the given aggregates and a ``salts`` column."""
        return self._rows.groupBy(self._key).agg(
            *aggregates, F.collect_set("salt").alias("salts")
        )

    def join(self, summaries: DataFrame) -> DataFrame:
        """Inner join each row to its key's summary. Rows whose summary was filtered out are dropped."""
        replicated = summaries.withColumn("salt", F.explode("salts")).drop("salts")
        return self._rows.join(replicated, [self._key, "salt"]).drop("salt")
