"""Typed, read-only access to the monitoring tables."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.schemas import TABLES
from runwatch.session import configure_session
from runwatch.settings import DEFAULT_RULES, Rules
from runwatch.sources import files


class Tables:
    """Reader for a directory that stores each table as a Parquet file or directory named ``<table>.parquet``.

    Unless ``rules`` is given, a ``rules.json`` in the directory overrides the defaults, so that all
    jobs and queries on these tables use the same rules.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules | None = None):
        self.spark = configure_session(spark)
        self.folder = files.qualify_path(spark, folder)
        if not files.find_last_glob_match(spark, self.location("*")):
            raise FileNotFoundError(f"There are no tables in {self.folder}.")
        rules_path = f"{self.folder}/rules.json"
        if rules is None and files.exists(spark, rules_path):
            rules = Rules.from_json(files.read_text(spark, rules_path))
        self.rules = rules or DEFAULT_RULES

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[name].ddl).parquet(self.location(name))

    def read_files(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read specific files of a table, identified by the URIs that Spark reports for them."""
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        return (
            self.spark.read.schema(TABLES[name].ddl).parquet(*escaped_paths)
            if paths
            else empty_table(self.spark, name)
        )

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read a landed table as a file stream. Options such as ``maxBytesPerTrigger`` control micro-batch size."""
        # The file source accepts a single file only if it is matched by a glob pattern.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark skips files modified more than a week before the newest file.
        reader = self.spark.readStream.schema(TABLES[name].ddl).option(
            "maxFileAge", "36500d"
        )
        return reader.options(**(options or {})).parquet(pattern)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}"
        for column, dtype in TABLES[name].types.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def load_table(
    spark: SparkSession,
    name: str,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from any Spark source (Parquet, ORC, JSON, JDBC) and cast it to the declared schema.

    ``location`` is a path, or a table name for JDBC. ``renames`` maps source column names to the
    declared ones. Other columns, such as credentials stored with a registration, are never read.
    """
    types = TABLES[name].types
    source_columns = {column: column for column in types} | {
        new: old for old, new in (renames or {}).items()
    }
    reader = configure_session(spark).read.format(fmt).options(**(options or {}))
    if fmt == "json":
        ddl = ", ".join(
            f"`{source_columns[column]}` {dtype}" for column, dtype in types.items()
        )
        reader = reader.schema(ddl).option("mode", "FAILFAST")
    df = reader.load(dbtable=location) if fmt == "jdbc" else reader.load(location)
    if "request_id" not in df.columns and not TABLES[name].landed:
        df = df.withColumn("request_id", F.lit(None))
    return df.select(
        *(
            df[source_columns[column]].cast(dtype).alias(column)
            for column, dtype in types.items()
        )
    )
