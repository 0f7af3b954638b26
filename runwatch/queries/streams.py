"""Queries that run each streaming job over all landed feed data and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.queries.common import AS_OF, FIRST_MISSED_TICK, create_scratch_store
from runwatch.streaming import (
    config_changes,
    live_monitor,
    notifications,
    recoveries,
    run_state,
    signals,
)


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations from both platforms into the runs table and failure log, and return the runs."""
    store = create_scratch_store(spark, data_dir)
    run_state.stream_run_state(store).awaitTermination()
    time_columns = ["start_time", "end_time", "created_at", "modified_at", "as_of_date"]
    return store.read("runs").select(
        "run_id", "job_id", "instance", "status", *time_columns
    )


def stream_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per failed run of a tracked job in the live feed and return the alerted runs."""
    store = create_scratch_store(spark, data_dir)
    notifications.stream_job_alerts(store).awaitTermination()
    return store.read("alerted_job_runs").drop("poll_id", "position")


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per flow and local day from the live feed, starting with no stored runs or incidents."""
    store = create_scratch_store(spark, data_dir, "runs", "incident_log")
    notifications.stream_incidents(store).awaitTermination()
    return store.read("incidents")


def stream_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and feeds, and return failures evaluated against the registrations as of detection time."""
    store = create_scratch_store(spark, data_dir)
    config_changes.stream_config_changes(store).awaitTermination()
    return store.read("judged_failures").drop("poll_id", "position", "error_message")


def stream_recoveries(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Match incoming re-runs to the failures stored on the date of ``now`` and return the repairs."""
    store = create_scratch_store(spark, data_dir)
    recoveries.stream_recoveries(store, now.date()).awaitTermination()
    return store.read("repairs").drop("rerun_url")


def stream_long_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs flagged for exceeding their time limit while still in progress."""
    store = create_scratch_store(spark, data_dir)
    signals.stream_long_running(store).awaitTermination()
    return store.read("overdue_runs")


def stream_missed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled slots whose window closed without any run starting."""
    store = create_scratch_store(spark, data_dir)
    signals.stream_missed_slots(store).awaitTermination()
    return store.read("missed_slots")


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the runs observed in each status, per factory and workspace."""
    store = create_scratch_store(spark, data_dir)
    signals.stream_hourly_status(store).awaitTermination()
    return store.read("hourly_status")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely outages: failure bursts across several flows or jobs in one factory or workspace."""
    store = create_scratch_store(spark, data_dir)
    signals.stream_failure_bursts(store).awaitTermination()
    return store.read("failure_bursts").drop("period")


def stream_live_monitor(
    spark: SparkSession, data_dir: str, first: datetime = FIRST_MISSED_TICK
) -> DataFrame:
    """Run both monitors and the recheck on the live feeds from ``first``, and return the outbox tickets and alerts."""
    store = create_scratch_store(spark, data_dir)
    live_monitor.stream_live_monitor(store, first).awaitTermination()
    return store.read("outbox")
