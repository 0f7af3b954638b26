"""Date-partitioned Parquet tables with atomic multi-table commits.

A cycle must update its tables and its outbox atomically. A job therefore writes new partition directories, then
publishes a small manifest listing each table's current directories. Nothing is overwritten or deleted: an interrupted
job leaves only directories that the manifest does not reference, and a retry starts from the same table state.

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.schemas import TABLES
from runwatch.settings import Rules
from runwatch.sources import files
from runwatch.sources.tables import Tables, empty_table

log = logging.getLogger(__name__)

# Sentinel in a table's directory list that represents the store's initial data.
_INITIAL = "initial"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableChange(NamedTuple):
    """A change to one table in a commit, created by `replace`, `append`, `upsert` or `delete`."""

    table: str
    mode: Literal["replace", "append", "upsert"]
    rows: DataFrame
    deleted: DataFrame | None = None


def replace(table: str, rows: DataFrame) -> TableChange:
    """Replace the table's contents with ``rows``. Undeclared columns are written, but ignored by table reads."""
    return TableChange(table, "replace", rows)


def append(table: str, rows: DataFrame) -> TableChange:
    """Append rows without reading or rewriting existing directories."""
    return TableChange(table, "append", rows.select(*TABLES[table].columns))


def upsert(
    table: str, rows: DataFrame, deleted: DataFrame | None = None
) -> TableChange:
    """Delete the keys in ``deleted`` or ``rows``, then insert ``rows``. Only matching directories are rewritten."""
    if not TABLES[table].key:
        raise ValueError(f"{table} has no key; add to it with append.")
    return TableChange(table, "upsert", rows.select(*TABLES[table].columns), deleted)


def delete(table: str, keys: DataFrame) -> TableChange:
    """Delete all rows whose key appears in ``keys``."""
    return upsert(table, empty_table(keys.sparkSession, table), keys)


class StateStore(Tables):
    """Versioned tables as of the latest commit under ``root``.

    Initial data comes from ``folder``, which also contains the landed feeds and is never written to; tables missing
    from it start empty. ``folder`` may be the root of another store. It defaults to the one used by the latest commit,
    or else to ``root``, so a plain directory of tables can also be opened as a store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str | None = None,
        rules: Rules | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.refresh()
        self._start = files.qualify_path(
            spark, folder or self._pointer.get("folder", root)
        )
        has_base_store = self._start != self.root and files.exists(
            spark, f"{self._start}/_commits"
        )
        self._earlier = StateStore(spark, self._start) if has_base_store else None
        super().__init__(
            spark, self._earlier.folder if self._earlier else self._start, rules
        )

    def refresh(self) -> None:
        """Load the latest commit, regardless of which job wrote it."""
        latest_commit = files.find_last_glob_match(
            self.spark, f"{self.root}/_commits/[0-9]*"
        )
        self.version, self._pointer = 0, {"tables": {}, "progress": {}, "views": {}}
        if latest_commit:
            self.version = int(latest_commit)
            self._pointer = json.loads(
                files.read_published_text(
                    self.spark, f"{self.root}/_commits/{latest_commit}"
                )
            )

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress marker from a job's last commit, such as its ticks or a batch ID."""
        return self._pointer["progress"].get(job, default)

    def read(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally filtered to ``days``. Later commits do not affect the result."""
        df = self._read(name, self._folders(name))
        return (df if days is None else df.filter(F.col("_day").isin(*days))).drop(
            "_day", "_folder"
        )

    def commit(
        self,
        label: str,
        changes: Iterable[TableChange],
        progress: Mapping[str, Any] | None = None,
    ) -> dict[str, DataFrame]:
        """Apply the changes atomically and return the rows written to each table, read back from storage.

        ``label`` is included in the new directory names. Raises FileExistsError if another writer committed first.
        """
        changes = list(changes)
        names = [change.table for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"A commit takes one change per table, not {names}.")
        for change in changes:
            _validate_columns(change)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._write), change, label
                )
                for change in changes
            ]
        results = {name: future.result() for name, future in zip(names, futures)}
        self._publish(
            label,
            tables={name: folders for name, (folders, _) in results.items()},
            progress=progress or {},
        )
        return {name: df for name, (_, df) in results.items()}

    def compact(self, name: str) -> None:
        """Compact each date partition that spans multiple directories. Other partitions are not rewritten."""
        day_by_folder = {
            folder: folder.rpartition("/")[2] for folder in self._folders(name)
        }
        last_folder_by_day = {day: folder for folder, day in day_by_folder.items()}
        fragmented_days = {
            day
            for folder, day in day_by_folder.items()
            if folder != last_folder_by_day[day]
        }
        if fragmented_days:
            df = self._read(
                name,
                [
                    folder
                    for folder, day in day_by_folder.items()
                    if day in fragmented_days
                ],
            )
            compacted_folders = self._save(
                name, df.hint("rebalance", "_day").drop("_day", "_folder"), "compact"
            )
            self._publish(
                "compact",
                tables={
                    name: [
                        last_folder_by_day[day]
                        for day in last_folder_by_day
                        if day not in fragmented_days
                    ]
                    + compacted_folders
                },
            )

    def keep_views(self, views: Mapping[str, str]) -> None:
        """Register catalog views from a mapping of ``database.view`` to table. Every later commit refreshes them."""
        self._publish("views", views=views)

    def folders_in_use(self) -> set[str]:
        """Return the directories under ``root`` that contain current rows. Other table directories may be expired."""
        tables = self._pointer["tables"].items()
        return {
            f"{self.root}/{name}/{folder}"
            for name, folders in tables
            for folder in folders
            if folder != _INITIAL
        }

    def _publish(self, label: str, **updates: Mapping) -> None:
        manifest = self._pointer | {
            section: {**self._pointer[section], **values}
            for section, values in updates.items()
        }
        manifest |= {"label": label, "folder": self._start}
        files.publish_text(
            self.spark,
            f"{self.root}/_commits/{self.version + 1:012d}",
            json.dumps(manifest),
        )
        self.version, self._pointer = self.version + 1, manifest
        log.info("Committed version %d, %s", self.version, label)
        for view, name in manifest["views"].items():
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]} LOCATION '{self.root}/_views'"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {self._as_sql(name)}")

    def _folders(self, name: str) -> list[str]:
        if name in self._pointer["tables"]:
            return self._pointer["tables"][name]
        if self._earlier:
            return [_INITIAL] if self._earlier._folders(name) else []
        return (
            [_INITIAL]
            if TABLES[name].landed or files.exists(self.spark, self.location(name))
            else []
        )

    def _write(self, change: TableChange, label: str) -> tuple[list[str], DataFrame]:
        """Write a change and return the table's updated directory list and the added rows."""
        name = change.table
        key_columns = list(TABLES[change.table].key)
        new_folders = self._save(name, change.rows, label)
        written_df = (
            self._scan(name, new_folders, dict(change.rows.dtypes))
            if new_folders
            else change.rows.limit(0)
        )
        retained_folders = [] if change.mode == "replace" else self._folders(name)
        if change.mode == "upsert" and retained_folders:
            keys_df = (
                written_df.select(*key_columns)
                if change.deleted is None
                else written_df.select(*key_columns).union(
                    change.deleted.select(*key_columns)
                )
            )
            matched_folders_df = (
                self._read(name, retained_folders)
                .join(keys_df, key_columns, "left_semi")
                .select("_folder")
                .distinct()
            )
            if stale_folders := [folder for (folder,) in matched_folders_df.collect()]:
                unmatched_df = (
                    self._read(name, stale_folders)
                    .join(keys_df, key_columns, "left_anti")
                    .select(*TABLES[name].columns)
                )
                retained_folders = sorted(
                    {*retained_folders} - {*stale_folders}
                ) + self._save(name, unmatched_df, label)
        return retained_folders + new_folders, written_df.select(*change.rows.columns)

    def _save(self, name: str, rows: DataFrame, label: str) -> list[str]:
        """Write rows partitioned by date and return the new partition directories."""
        table = TABLES[name]
        commit_dir = f"commit={label}.{uuid4().hex[:12]}"
        output_df = rows.withColumn(table.partition, F.expr(table.day))
        output_df.write.partitionBy(table.partition).parquet(
            f"{self.root}/{name}/{commit_dir}"
        )
        return [
            f"{commit_dir}/{day}"
            for day in files.matches(self.spark, f"{self.root}/{name}/{commit_dir}/*=*")
        ]

    def _scan(
        self, name: str, folders: Sequence[str], types: Mapping[str, str]
    ) -> DataFrame:
        types = {**types, "commit": "string", TABLES[name].partition: "date"}
        reader = self.spark.read.schema(", ".join(map(" ".join, types.items())))
        return reader.option("basePath", f"{self.root}/{name}").parquet(
            *(f"{self.root}/{name}/{f}" for f in folders)
        )

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table, adding ``_day`` and ``_folder`` columns."""
        table, dfs = TABLES[name], []
        if _INITIAL in folders or not folders:
            initial_df = (
                (self._earlier or super()).read(name)
                if folders
                else empty_table(self.spark, name)
            )
            dfs.append(
                initial_df.selectExpr(
                    "*", f"{table.day} AS _day", f"'{_INITIAL}' AS _folder"
                )
            )
        if committed_folders := [folder for folder in folders if folder != _INITIAL]:
            partition_column = table.partition
            folder_expr = f"concat('commit=', commit, '/{partition_column}=', coalesce(string({partition_column}), '{_NULL_PARTITION}')) AS _folder"
            dfs.append(
                self._scan(name, committed_folders, table.types).selectExpr(
                    *table.columns, f"{partition_column} AS _day", folder_expr
                )
            )
        return dfs[0].union(dfs[1]) if len(dfs) > 1 else dfs[0]

    def _as_sql(self, name: str) -> str:
        """Build a SQL query for a table's current rows, excluding ``request_id``, which initial tables lack."""
        types = {
            column: dtype
            for column, dtype in TABLES[name].types.items()
            if column != "request_id"
        }
        # Cast explicitly, because Spark cannot infer the type of an all-null partition column.
        columns = ", ".join(
            f"date({column}) AS {column}" if types[column] == "date" else column
            for column in types
        )
        folders = self._folders(name)
        base_path = f"{self.root}/{name}"
        queries = []
        if _INITIAL in folders:
            parquet_query = (
                f"SELECT {', '.join(types)} FROM parquet.`{self.location(name)}`"
            )
            queries.append(
                self._earlier._as_sql(name) if self._earlier else parquet_query
            )
        if committed_folders := [folder for folder in folders if folder != _INITIAL]:
            queries.append(
                f"SELECT {columns} FROM parquet.`{base_path}/{{{','.join(committed_folders)}}}` WITH ('basePath' = '{base_path}')"
            )
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in types.items()
        )
        return " UNION ALL ".join(queries) or f"(SELECT {null_columns} LIMIT 0)"


def _validate_columns(change: TableChange) -> None:
    actual_types = dict(change.rows.dtypes)
    invalid_columns = [
        column
        for column, dtype in TABLES[change.table].types.items()
        if actual_types.get(column) != dtype
    ]
    if invalid_columns:
        raise ValueError(
            f"Rows for {change.table} lack these columns or have other types: {invalid_columns}"
        )
