"""Polling queries: tracked jobs, due slots, open runs, worklists and their matching runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import matching, registry, schedule
from runwatch.queries.common import AFTER_MIDNIGHT, AS_OF, create_views
from runwatch.settings import FLOW, JOB

_JOB_COLUMNS = ["platform", "job_id", "instance"]
_WORKLIST_COLUMNS = ["data_product", "status", "run_id", "schedule"]
_MATCH_COLUMNS = [
    "instance",
    "job_id",
    "schedule",
    "anchor",
    "run_id",
    "status",
    "start_time",
]


def unified_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations from both platforms in a common schema."""
    setting_columns = [
        "data_product",
        "schedule",
        "job_type",
        "is_tracking",
        "estimated_duration",
        "incident_creation",
    ]
    return create_views(spark, data_dir).registry.select(
        *_JOB_COLUMNS, *setting_columns
    )


def tracked_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored registrations from both platforms."""
    return registry.tracked_jobs(create_views(spark, data_dir).registry).select(
        *_JOB_COLUMNS, "data_product", "schedule"
    )


def schedule_slots(
    spark: SparkSession, data_dir: str, now: datetime = AFTER_MIDNIGHT
) -> DataFrame:
    """Return every tracked schedule slot with its most recent occurrence and whether it is due."""
    views = create_views(spark, data_dir)
    slots_df = schedule.anchor_slots(views.slots, now, views.rules)
    return slots_df.withColumnRenamed("schedule", "slot").select(
        *_JOB_COLUMNS, "position", "slot", "anchor", "is_due"
    )


def due_slots(
    spark: SparkSession, data_dir: str, now: datetime = AFTER_MIDNIGHT
) -> DataFrame:
    """Return slots whose window contains ``now``, whether or not they have a recorded run."""
    views = create_views(spark, data_dir)
    return schedule.due_slots(views.slots, now, views.rules).select(
        *_JOB_COLUMNS, "schedule", "anchor"
    )


def unlogged_slots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the distinct due slots on both platforms that have no run recorded today."""
    return (
        create_views(spark, data_dir)
        .waiting_slots(now)
        .select(*_JOB_COLUMNS, "schedule", "position", "anchor")
    )


def current_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return stored runs that were recorded today or carried over from yesterday evening."""
    views = create_views(spark, data_dir)
    return schedule.filter_current_runs(
        views.runs, now, views.rules.worklist_carry_from
    )


def active_runs(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the open runs of tracked flows and jobs that are still being monitored."""
    return (
        create_views(spark, data_dir)
        .active_runs(now)
        .select(*_JOB_COLUMNS, "run_id", "status", "start_time")
    )


def flow_worklist(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the flows to poll: due slots with no run recorded today, and runs that are still open."""
    worklist_df = create_views(spark, data_dir, FLOW).worklist(now)
    return worklist_df.select(
        "job_id", "instance", "subscription_id", "resource_group", *_WORKLIST_COLUMNS
    )


def job_worklist(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the jobs to poll: due slots with no run recorded today, and runs that are still open."""
    return (
        create_views(spark, data_dir, JOB)
        .worklist(now)
        .select("job_id", "instance", *_WORKLIST_COLUMNS)
    )


def flow_slot_matches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the matching run for each due, unrecorded flow slot."""
    return create_views(spark, data_dir, FLOW).slot_matches(now).select(*_MATCH_COLUMNS)


def job_slot_matches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the due, unrecorded job slots that match the job's latest run."""
    return create_views(spark, data_dir, JOB).slot_matches(now).select(*_MATCH_COLUMNS)


def open_run_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the current state of every stored run that is still open."""
    views = create_views(spark, data_dir)
    return matching.refresh_active_runs(
        views.active_runs(now), views.snapshot(now, ["status", "end_time"])
    )
