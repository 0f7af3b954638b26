"""Recovery queries: today's failures and the manual re-runs that resolved them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import recovery
from runwatch.plans import recheck
from runwatch.plans.views import Views
from runwatch.queries.common import AS_OF, create_scratch_store, create_views
from runwatch.settings import FLOW, JOB


def open_failures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return today's failed runs of tracked flows and jobs, with the cutoff from which re-runs are eligible."""
    return create_views(spark, data_dir).open_failures(now)


def rerun_candidates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return unrecorded successful runs on both platforms that could resolve at least one of today's failures."""
    reruns_df = create_views(spark, data_dir).recovery_timeline(now).filter("is_rerun")
    return reruns_df.select(
        "platform", "instance", "job_id", "run_id", "start_time", "end_time"
    )


def flow_recovery_matches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Match each of today's flow failures to the earliest successful re-run not assigned to another failure."""
    return _get_recovery_matches(create_views(spark, data_dir, FLOW), now)


def job_recovery_matches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Match each of today's job failures to the latest unassigned successful re-run among the job's latest runs."""
    return _get_recovery_matches(create_views(spark, data_dir, JOB), now)


def recovery_cycle(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the runs table after a full recheck, which also removes repaired runs from the failure log."""
    store = create_scratch_store(spark, data_dir)
    recheck.run_recheck(store, now)
    return store.read("runs")


def failure_log_cleanup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Remove failures resolved by a re-run and return the failure log."""
    store = create_scratch_store(spark, data_dir)
    recheck.clear_failures(store, now)
    return store.read("failure_log")


def _get_recovery_matches(views: Views, now: datetime) -> DataFrame:
    rerun_columns = ["rerun_id", "rerun_start", "rerun_end"]
    timeline_df = views.recovery_timeline(now)
    repairs_df = recovery.assign_recoveries(timeline_df).select(
        "run_id", *rerun_columns
    )
    failures_df = recovery.count_candidates(timeline_df).join(
        repairs_df, "run_id", "left"
    )
    return failures_df.select(
        "run_id", "job_id", "instance", "cutoff", "candidate_count", *rerun_columns
    )
