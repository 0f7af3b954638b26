"""Feed queries: typed observations, rejected records, snapshots, errors, parameters and run URLs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import snapshots
from runwatch.operators.registry import with_run_url
from runwatch.plans import ingest
from runwatch.queries.common import AS_OF, create_scratch_store, create_views
from runwatch.schemas import PLATFORM_JOB_KEY
from runwatch.settings import FLOW, JOB


def flow_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow feed into typed observations, quarantining invalid records."""
    store = create_scratch_store(spark, data_dir)
    ingest.ingest_feed(store, FLOW)
    return store.read("flow_observations")


def job_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job feed (single-record or paginated) into typed observations, quarantining invalid records."""
    store = create_scratch_store(spark, data_dir)
    ingest.ingest_feed(store, JOB)
    return store.read("job_observations")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid records from both feeds, each with a rejection reason."""
    store = create_scratch_store(spark, data_dir)
    ingest.quarantine_feeds(store)
    return store.read("quarantine")


def feed_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the reported state of every run as of ``now``."""
    columns = ["platform", "run_id", "job_id", "instance", *snapshots.STATE_COLUMNS]
    return (
        create_views(spark, data_dir)
        .snapshot(now)
        .select(*columns, "observed_at", "poll_id", "position")
    )


def latest_runs(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the latest runs of each flow and job, as the platforms would list them."""
    views = create_views(spark, data_dir)
    state_columns = ["status", "start_time", "updated_at"]
    latest = snapshots.latest_runs(
        views.snapshot(now, state_columns), views.rules.listed_runs
    )
    return latest.select(*PLATFORM_JOB_KEY, "recency", "run_id", *state_columns)


def job_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error code and best available message for each failed job record."""
    failed = create_views(spark, data_dir, JOB).failed_observations()
    columns = [
        "poll_id",
        "position",
        "job_id",
        "run_id",
        "error_code",
        "error_message",
        "message_source",
    ]
    return failed.select(*columns).distinct()


def run_parameters_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode observed parameters into name-value rows, regardless of JSON structure, with secrets masked."""
    views = create_views(spark, data_dir)
    return snapshots.explode_parameters(views.observations(), views.rules)


def flow_run_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of each observed flow run from its registration."""
    views = create_views(spark, data_dir, FLOW)
    runs = (
        views.observations().select(*PLATFORM_JOB_KEY, "run_id", "run_url").distinct()
    )
    return with_run_url(runs, views.registry, views.rules).select(
        "instance", "job_id", "run_id", "run_url"
    )
