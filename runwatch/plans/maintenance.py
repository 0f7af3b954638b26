"""Maintain the run tables and publish the dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.times import format_path_timestamp
from runwatch.operators import housekeeping
from runwatch.operators.keyed import union_all
from runwatch.plans.views import Views
from runwatch.sources.store import StateStore, append, replace
from runwatch.sources.tables import Tables

# Maps each dashboard dataset to the column, if any, that flags rows needing attention.
DASHBOARD_FLAGS = {
    "job_report": "not_started_flag",
    "run_report": "long_running_flag",
    "failure_report": None,
    "status_dim": None,
}


def archive_old_runs(store: StateStore, now: datetime) -> None:
    """Move old runs to history in one commit, appending new directories without rewriting existing history."""
    retained, archived = housekeeping.archive_runs(
        store.read("runs"), store.read("run_history"), store.read("failure_log"), now
    )
    store.commit(
        f"archive-{format_path_timestamp(now)}",
        [append("run_history", archived), replace("runs", retained)],
    )


def compact_history(store: StateStore) -> DataFrame:
    """Compact history to one row per run and return it with a ``versions`` column.

    Rows without a run id are moved to ``unidentified_history``.
    """
    compacted, unidentified = housekeeping.compact_history(store.read("run_history"))
    rebalanced = compacted.hint("rebalance", "as_of_date")
    changes = [
        replace("run_history", rebalanced),
        append("unidentified_history", unidentified),
    ]
    return store.commit("compact", changes)["run_history"]


def scrub_secrets(store: StateStore, table: str = "runs") -> DataFrame:
    """Rewrite the run table or the failure log with secrets masked, and return each row with its masking outcome."""
    return store.commit(
        "scrub",
        [replace(table, housekeeping.scrub_secrets(store.read(table), store.rules))],
    )[table]


def refresh_dashboard(tables: Tables, output_path: str, now: datetime) -> StateStore:
    """Publish all datasets atomically under ``output_path``. Readers see the previous refresh until the commit."""
    views = Views(tables)
    output_store = StateStore(tables.spark, output_path, tables.folder)
    changes = [
        replace("job_report", views.job_report(now)),
        replace("run_report", views.run_report(now)),
        replace("failure_report", views.failure_report(now)),
        replace("status_dim", tables.read("status_dim")),
    ]
    output_store.commit(f"refresh-{format_path_timestamp(now)}", changes)
    return output_store


def summarize_dashboard(read_dataset: Callable[[str], DataFrame]) -> DataFrame:
    """Count the rows, distinct jobs and flagged rows in each dataset, loaded by name with ``read_dataset``."""

    def summarize_dataset(name: str, flag_column: str | None) -> DataFrame:
        df = read_dataset(name)
        zero = F.lit(0).cast("bigint")
        return df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            (F.count_distinct("job_id") if "job_id" in df.columns else zero).alias(
                "job_count"
            ),
            (F.count_if(F.col(flag_column) == "Y") if flag_column else zero).alias(
                "flagged_count"
            ),
        )

    return union_all(
        summarize_dataset(name, flag_column)
        for name, flag_column in DASHBOARD_FLAGS.items()
    )
