"""Expand schedules into slots, and build the worklist of due slots and open runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    NOT_STARTED,
    ACTIVE_STATUSES,
    QUEUED,
    RUNNING,
    status_in,
)
from runwatch.functions.times import (
    at_or_after_time_of_day,
    instant,
    latest_occurrence,
    add_micros,
    slot_offset,
    slot_window,
)
from runwatch.operators.keyed import lookup
from runwatch.operators.registry import filter_tracked_runs, tracked_jobs
from runwatch.schemas import JOB_KEY, PLATFORM_JOB_KEY
from runwatch.settings import DEFAULT_RULES, FLOW, Rules


def explode_schedule_slots(registry: DataFrame) -> DataFrame:
    """Explode each tracked registration's comma-separated ``schedule`` into one row per scheduled time.

    ``position`` is the time's index in the list, and ``slot_offset`` is null if the time is invalid.
    """
    tokens = F.posexplode(F.split("schedule", ",")).alias("position", "token")
    slot = F.trim("token")
    return (
        tracked_jobs(registry)
        .select("*", tokens)
        .withColumns({"schedule": slot, "slot_offset": slot_offset(slot)})
        .drop("token")
    )


def anchor_slots(
    slots: DataFrame, now: datetime | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``anchor``, each slot's latest occurrence, and ``is_due``, whether ``now`` is within its window."""
    anchor = latest_occurrence(F.col("slot_offset"), now)
    is_due = F.coalesce(
        instant(now) <= add_micros(anchor, slot_window(rules)), F.lit(False)
    )
    return slots.withColumns(
        {"seen_at": instant(now), "anchor": anchor, "is_due": is_due}
    )


def due_slots(
    slots: DataFrame, now: datetime | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the slots whose window contains ``now``. Windows include both bounds and may span midnight."""
    return anchor_slots(slots, now, rules).filter("is_due").drop("is_due")


def deduplicate_slots(slots: DataFrame) -> DataFrame:
    """Deduplicate each job's anchored slots, keeping the lowest position across its registrations."""
    return slots.groupBy("seen_at", *PLATFORM_JOB_KEY, "schedule", "anchor").agg(
        F.min("position").alias("position")
    )


def unlogged_slots(slots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the anchored slots with no run recorded on the UTC date of their tick.

    Slots are never broadcast: Spark estimates their size from the registry, however many times and ticks there are.
    """
    join_keys = [*JOB_KEY, "schedule", "as_of_date"]
    dated_slots = slots.withColumn("as_of_date", F.to_date("seen_at"))
    logged_slots = (
        runs.withColumn("schedule", F.trim("schedule")).select(*join_keys).distinct()
    )
    return dated_slots.join(logged_slots, join_keys, "left_anti").drop("as_of_date")


def is_current(now: datetime | Column, carry_from: str) -> Column:
    """Check whether a run was recorded today, or yesterday with a start time of day at or after ``carry_from``."""
    today = F.to_date(instant(now))
    as_of_date = F.col("as_of_date")
    is_carried_over = (as_of_date == F.date_sub(today, 1)) & at_or_after_time_of_day(
        "start_time", carry_from
    )
    return (as_of_date == today) | is_carried_over


def filter_current_runs(runs: DataFrame, now: datetime, carry_from: str) -> DataFrame:
    """Return today's runs, plus yesterday's runs that started at or after ``carry_from``."""
    return runs.filter(is_current(now, carry_from))


def is_open_on(platform: Column) -> Column:
    """Check whether a stored status counts as open on a platform. ``InProgress`` applies only to flows."""
    return status_in(RUNNING, QUEUED) | (
        (platform == FLOW) & status_in(*ACTIVE_STATUSES)
    )


def active_runs(
    registry: DataFrame, runs: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the current, open runs of tracked jobs, once per platform."""
    return filter_tracked_runs(
        _get_open_run_candidates(runs, now, rules), registry
    ).filter(is_open_on(F.col("platform")))


def worklist(
    registry: DataFrame, runs: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the polling worklist per registration: due slots without a run, and runs that are still open."""
    registry_columns = [
        *PLATFORM_JOB_KEY,
        "subscription_id",
        "resource_group",
        "data_product",
    ]
    pending_slots = unlogged_slots(
        due_slots(explode_schedule_slots(registry), now, rules), runs
    ).select(
        *registry_columns,
        F.lit(NOT_STARTED).alias("status"),
        F.lit("0").alias("run_id"),
        "schedule",
    )
    open_runs = (
        lookup(
            _get_open_run_candidates(runs, now, rules),
            tracked_jobs(registry).select(*registry_columns),
            JOB_KEY,
        )
        .filter(is_open_on(F.col("platform")))
        .select(*registry_columns, "status", "run_id", F.lit("").alias("schedule"))
    )
    return pending_slots.unionByName(open_runs)


def _get_open_run_candidates(runs: DataFrame, now: datetime, rules: Rules) -> DataFrame:
    return filter_current_runs(runs, now, rules.worklist_carry_from).filter(
        status_in(*ACTIVE_STATUSES)
    )
