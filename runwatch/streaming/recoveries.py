"""Repair one day's stored failures as their re-runs arrive on the live feeds."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.functions.times import instant
from runwatch.operators import recovery
from runwatch.operators.housekeeping import scrub_secrets
from runwatch.operators.keyed import lookup
from runwatch.operators.registry import filter_by_jobs
from runwatch.operators.snapshots import build_feed_snapshot
from runwatch.plans.views import StreamingViews, Views
from runwatch.schemas import get_table_columns
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, upsert
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start

_RUN_KEY = ["platform", "run_id"]
_LAST_MILLISECOND = time(23, 59, 59, 999_000)


def stream_recoveries(
    store: StateStore, day: date, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``repairs``, the run table and the failure log for the failures recorded on a UTC day.

    Each batch reassigns re-runs for the affected jobs, using the current run table with this stream's own repairs
    rolled back. Earlier repairs can therefore be revised or reverted as new data arrives, while any other changes
    made to a row in the meantime are preserved.
    """
    day_end = datetime.combine(day, _LAST_MILLISECOND, UTC)
    states = build_feed_snapshot(
        StreamingViews(store, options=pace.source_options).observations(), day_end
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        unrepaired_views = Views(store)
        repairs = store.read("repairs")
        repaired_failures = store.read("repaired_failures", [day]).join(
            repairs, ["run_id", "rerun_id"], "left_semi"
        )
        unrepaired_views.runs = recovery.undo_repairs(
            unrepaired_views.runs, repaired_failures
        )
        failures = materialize(unrepaired_views.open_failures(day_end))
        existing_states = store.read("rerun_states")
        incoming_states = filter_by_jobs(batch, failures).select(
            *get_table_columns("rerun_states")
        )
        superseded_states = existing_states.join(batch, _RUN_KEY, "left_semi")
        affected_jobs = superseded_states.unionByName(incoming_states)
        snapshot = filter_by_jobs(
            existing_states.join(batch, _RUN_KEY, "left_anti"), affected_jobs
        ).unionByName(incoming_states)
        timeline = unrepaired_views.timeline_of(
            filter_by_jobs(failures, affected_jobs),
            snapshot.withColumn("seen_at", instant(day_end)),
        )
        previous_repairs = materialize(repairs.join(failures, _RUN_KEY, "left_semi"))
        updated_repairs = materialize(
            filter_by_jobs(previous_repairs, affected_jobs, "left_anti").unionByName(
                recovery.assign_recoveries(timeline)
            )
        )
        resolved_repairs = (
            materialize(recovery.resolve_repair_conflicts(df).select(*df.columns))
            for df in (previous_repairs, updated_repairs)
        )
        return [
            upsert("rerun_states", incoming_states, deleted=superseded_states),
            upsert(
                "repairs",
                updated_repairs.subtract(previous_repairs),
                deleted=previous_repairs.subtract(updated_repairs),
            ),
            *_reconcile_repairs(
                store, unrepaired_views.runs, *resolved_repairs, day_end
            ),
        ]

    return start(f"recoveries-{day}", states, store, process_batch, pace)


def _reconcile_repairs(
    store: StateStore,
    runs: DataFrame,
    previous_repairs: DataFrame,
    updated_repairs: DataFrame,
    now: datetime,
) -> list[TableChange]:
    """Apply new repairs and restore failures that no longer have a repair.

    Cleared log rows are archived with their secrets masked, so restoring them never re-exposes scrubbed values.
    """
    added_repairs = materialize(updated_repairs.subtract(previous_repairs))
    removed_repairs = previous_repairs.subtract(updated_repairs)
    reopened_ids = previous_repairs.join(updated_repairs, "run_id", "left_anti").select(
        "run_id"
    )
    updated_runs = recovery.build_repaired_runs(runs, added_repairs, now).unionByName(
        runs.join(reopened_ids, "run_id", "left_semi")
    )
    replaced_ids = added_repairs.select("run_id").union(
        removed_repairs.select(F.col("rerun_id").alias("run_id"))
    )
    cleared_failures, restored_failures = (
        lookup(
            store.read(table),
            keys.select("run_id"),
            ["run_id"],
            "left_semi",
            spread_by=["failed_time"],
        )
        for table, keys in (
            ("failure_log", added_repairs),
            ("cleared_failures", reopened_ids),
        )
    )
    return [
        upsert("runs", updated_runs, deleted=replaced_ids),
        upsert(
            "repaired_failures",
            recovery.get_overwritten_values(runs, added_repairs),
            deleted=reopened_ids,
        ),
        upsert("failure_log", restored_failures, deleted=added_repairs),
        upsert(
            "cleared_failures",
            scrub_secrets(cleared_failures, store.rules),
            deleted=reopened_ids,
        ),
    ]
