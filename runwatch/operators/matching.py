"""Match due schedule slots to runs in a snapshot and refresh the status of active runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.text import fill_null
from runwatch.functions.times import HOUR, MINUTE, add_micros
from runwatch.operators.keyed import union_all
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, PLATFORMS, Rules

# Slots and snapshots include their poll time, so all ticks of a catch-up are matched in one pass.
_POLLED_JOB_KEY = ["job_id", "instance", "platform", "seen_at"]
_MATCH_COLUMNS = [
    *_POLLED_JOB_KEY,
    "schedule",
    "position",
    "anchor",
    "run.run_id",
    "run.status",
    "run.start_time",
]
_RUN_KEY = ["platform", "run_id", "instance"]


def match_flow_runs(
    slots: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each due flow slot to the most recently updated run that started at or after its anchor.

    Anchors are whole seconds within the slot window, so runs are pre-aggregated to the latest update per
    start second. This bounds the rows per flow regardless of volume and avoids joining slots to runs.
    """
    seen_at = F.col("seen_at")
    candidates = snapshot.filter(
        (F.col("platform") == FLOW)
        & F.col("updated_at").between(
            add_micros(seen_at, -rules.flow_lookback_hours * HOUR), seen_at
        )
        & (
            F.col("start_time")
            >= add_micros(seen_at, -rules.flow_window_minutes * MINUTE)
        )
    )
    start_second = F.date_trunc("second", F.least("start_time", seen_at)).alias(
        "anchor"
    )
    latest_per_second = candidates.groupBy(*_POLLED_JOB_KEY, start_second).agg(
        F.max(F.struct("updated_at", "run_id", "status", "start_time")).alias("run")
    )
    anchor_window = Window.partitionBy(*_POLLED_JOB_KEY).orderBy(F.desc("anchor"))
    return (
        union_all([slots.filter(F.col("platform") == FLOW), latest_per_second])
        .withColumn("run", F.max("run").over(anchor_window))
        .filter(F.col("schedule").isNotNull() & F.col("run").isNotNull())
        .select(*_MATCH_COLUMNS)
    )


def match_job_runs(slots: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Match each due job slot to the job's latest run, unless that run started before the slot's anchor."""
    latest = (
        snapshot.filter(F.col("platform") == JOB)
        .groupBy(*_POLLED_JOB_KEY)
        .agg(F.max(F.struct("start_time", "run_id", "status")).alias("run"))
        .hint("merge")
    )
    start = F.col("run.start_time")
    return (
        slots.join(latest, _POLLED_JOB_KEY)
        .filter(start.isNull() | (start >= F.col("anchor")))
        .select(*_MATCH_COLUMNS)
    )


def match_slots(
    slots: DataFrame,
    snapshot: DataFrame,
    platforms: Sequence[str] = PLATFORMS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match the distinct slots of the given platforms to runs, using each platform's matching rule."""
    return union_all(
        (
            match_flow_runs(slots, snapshot, rules)
            if platform == FLOW
            else match_job_runs(slots, snapshot)
        )
        for platform in platforms
    )


def refresh_active_runs(active_runs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the stored and reported status of each active run still present in the snapshot."""
    stored = active_runs.select(
        *_RUN_KEY, "job_id", F.col("status").alias("stored_status")
    )
    changed = ~F.col("status").eqNullSafe(F.upper("stored_status"))
    return stored.join(
        snapshot.select(*_RUN_KEY, "status", "end_time"), _RUN_KEY
    ).select(
        "platform",
        "run_id",
        "job_id",
        "instance",
        "stored_status",
        "status",
        "end_time",
        changed.alias("changed"),
    )


def get_polled_runs(
    matches: DataFrame, active_runs: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return one snapshot row per matched or active run, with the schedule of its first matching slot, if any."""
    slot = F.struct("position", "schedule").alias("slot")
    run_schedules = (
        union_all([matches.select(*_RUN_KEY, slot), active_runs.select(*_RUN_KEY)])
        .groupBy(*_RUN_KEY)
        .agg(fill_null(F.min("slot")["schedule"], "").alias("schedule"))
    )
    return snapshot.join(run_schedules, _RUN_KEY)
