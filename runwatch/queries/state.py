"""Queries that run a job and return the updated tables: cycles, upserts, registration and maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.operators.keyed import union_all
from runwatch.operators.registry import is_tracked
from runwatch.operators.registry_changes import SETTING_COLUMNS
from runwatch.plans import ingest, maintenance, monitor, registration
from runwatch.plans.catch_up import catch_up
from runwatch.plans.views import Views
from runwatch.queries.common import (
    AS_OF,
    FIRST_MISSED_TICK,
    LAST_MISSED_TICK,
    create_scratch_store,
)
from runwatch.schemas import get_table_columns
from runwatch.settings import FLOW, JOB


def flow_monitor_cycle(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one full flow monitor cycle and return the runs table."""
    store = create_scratch_store(spark, data_dir)
    monitor.run_cycle(store, FLOW, now)
    return store.read("runs")


def job_monitor_cycle(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one full job monitor cycle and return the runs table."""
    store = create_scratch_store(spark, data_dir)
    monitor.run_cycle(store, JOB, now)
    return store.read("runs")


def monitor_catch_up(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_MISSED_TICK,
    last: datetime = LAST_MISSED_TICK,
) -> DataFrame:
    """Replay every missed tick of both monitors and the recheck, and return the runs table."""
    store = create_scratch_store(spark, data_dir)
    catch_up(store, first, last)
    return store.read("runs")


def flow_run_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert every flow run observed as of ``now`` and return the runs table."""
    store = create_scratch_store(spark, data_dir)
    ingest.merge_feed(store, FLOW, now)
    return store.read("runs")


def job_run_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert every job run observed as of ``now`` and return the runs table."""
    store = create_scratch_store(spark, data_dir)
    ingest.merge_feed(store, JOB, now)
    return store.read("runs")


def failure_log_append(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Append each newly failed run once and return the failure log; ``added`` flags the new rows."""
    store = create_scratch_store(spark, data_dir)
    existing_df = store.read("failure_log").withColumn("added", F.lit(False))
    added_df = ingest.log_failures(store, now).withColumn("added", F.lit(True))
    time_columns = ["start_time", "end_time", "failed_time", "as_of_date"]
    return union_all([existing_df, added_df]).select(
        "run_id",
        "job_id",
        "instance",
        "error_code",
        "error_message",
        *time_columns,
        "added",
    )


def register_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requested flows and jobs and return both registries in a common schema."""
    store = create_scratch_store(spark, data_dir)
    registration.register_jobs(store)
    setting_columns = [
        "schedule",
        "job_type",
        "is_tracking",
        "job_name",
        "estimated_duration",
        "incident_creation",
    ]
    return Views(store).registry.select(
        "platform", "request_id", "job_id", "instance", "data_product", *setting_columns
    )


def update_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requests as updates to the flows and jobs they reference, and return both registries."""
    store = create_scratch_store(spark, data_dir)
    updated_df = registration.update_registrations(
        store, store.read("registration_requests")
    )
    outcome_columns = F.col("change_id").alias("request_id"), is_tracked().eqNullSafe(
        True
    ).alias("tracked")
    return updated_df.select(
        "platform", "job_id", "instance", *SETTING_COLUMNS, *outcome_columns
    )


def register_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requested products whose names are new and return the product table."""
    store = create_scratch_store(spark, data_dir)
    registration.register_products(store)
    return store.read("product_config")


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected registration requests of every kind, with the rejection reason."""
    store = create_scratch_store(spark, data_dir)
    registration.register_jobs(store)
    registration.register_products(store)
    return store.read("refused_requests")


def archive_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Archive runs recorded before yesterday and return live and history rows; ``location`` is the source table."""
    store = create_scratch_store(spark, data_dir)
    maintenance.archive_old_runs(store, now)
    all_runs_df = union_all(
        store.read(table).withColumn("location", F.lit(table))
        for table in ("runs", "run_history")
    )
    return all_runs_df.select("location", *get_table_columns("run_history"))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history compacted to the latest row per run, with normalized status values."""
    time_columns = ["start_time", "end_time", "modified_at", "as_of_date"]
    compacted_df = maintenance.compact_history(create_scratch_store(spark, data_dir))
    return compacted_df.select(
        "run_id",
        "job_id",
        "instance",
        "status",
        *time_columns,
        "error_message",
        "versions",
    )


def stored_secret_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask plaintext secrets in the runs table and return each run's parameters."""
    scrubbed_df = maintenance.scrub_secrets(create_scratch_store(spark, data_dir))
    return scrubbed_df.select("run_id", "outcome", "masked_count", "job_parameters")
