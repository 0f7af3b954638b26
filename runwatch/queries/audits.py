"""Audits of the monitor's own configuration, state and notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import audits
from runwatch.queries.common import AS_OF, create_views
from runwatch.settings import JOB


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations that cause missed runs, duplicate report rows or misrouted incidents."""
    views = create_views(spark, data_dir)
    return audits.registry_audit(views.registry, views.tables.read("product_config"))


def unwatched_jobs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find flows and jobs that run on the platforms but are not tracked by the monitor."""
    views = create_views(spark, data_dir)
    return audits.unwatched_jobs(
        views.snapshot(now, ["status", "start_time"]), views.registry
    )


def unrecorded_failures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find platform-reported failures of tracked flows and jobs that are missing from the monitor's tables."""
    views = create_views(spark, data_dir)
    snapshot = views.snapshot(now, ["status", "start_time", "end_time"])
    logs = map(views.tables.read, ("alert_log", "repaired_failures"))
    return audits.unrecorded_failures(snapshot, views.registry, views.recorded, *logs)


def state_reconciliation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find stored runs that differ from the platform-reported state, and flag whether a cycle will correct them."""
    views = create_views(spark, data_dir)
    snapshot = views.snapshot(now, ["status", "start_time", "end_time"])
    return audits.state_reconciliation(views.runs, snapshot, views.active_runs(now))


def notification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed job runs with missing or duplicate alerts, and flows with multiple incidents on one local day."""
    views = create_views(spark, data_dir, JOB)
    logs = views.tables.read("alert_log"), views.tables.read("incident_log")
    return audits.notification_audit(views.recorded, views.registry, *logs, views.rules)
