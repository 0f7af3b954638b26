"""Historical run analytics: schedule adherence, reliability, workload and lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import adherence, lineage, reliability, workload
from runwatch.queries.common import AS_OF, create_views
from runwatch.settings import JOB
from runwatch.sources.store import StateStore


def slot_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a run started within each scheduled slot's window on the observed days, and its delay."""
    views = create_views(spark, data_dir)
    return adherence.slot_adherence(views.observations(), views.registry, views.rules)


def time_to_recovery(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the time from each failure to the next success of the same flow or job."""
    return reliability.compute_time_to_recovery(
        create_views(spark, data_dir).snapshot(
            now, ["status", "start_time", "end_time"]
        )
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per flow or job and flag those that are ongoing."""
    return reliability.failure_streaks(create_views(spark, data_dir).recorded)


def product_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics per data product: finished runs, failure rate and incidents."""
    views = create_views(spark, data_dir)
    incident_log = views.tables.read("incident_log")
    return reliability.compute_product_reliability(
        views.recorded, incident_log, views.registry, views.rules
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run status transitions and the time spent in each status."""
    return reliability.compute_status_transitions(
        create_views(spark, data_dir).observations()
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages that differ only in numbers, case or whitespace, with the affected runs and jobs."""
    store = StateStore(spark, data_dir)
    failures = reliability.get_known_failures(
        store.read("failure_log"), store.read("run_history")
    )
    return reliability.group_by_error_signature(failures)


def task_failure_hotspots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report which tasks in multi-task jobs fail, and how often."""
    return reliability.find_task_failure_hotspots(
        create_views(spark, data_dir, JOB).snapshot(now, ["tasks"])
    )


def instance_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent runs in each factory and workspace."""
    return workload.compute_instance_concurrency(create_views(spark, data_dir).recorded)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before an earlier run of the same flow or job ended."""
    return workload.find_overlapping_runs(create_views(spark, data_dir).recorded)


def estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manually entered duration estimate with the durations of the job's successful runs."""
    views = create_views(spark, data_dir)
    return workload.compute_estimate_calibration(
        views.recorded, views.registry, views.rules
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles over the full history, per factory or workspace and overall."""
    return workload.compute_duration_percentiles(create_views(spark, data_dir).history)


def alert_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the delay between a job run's end and its alert."""
    views = create_views(spark, data_dir)
    return workload.compute_alert_delay_percentiles(
        views.tables.read("alert_log"), views.recorded, views.rules
    )


def active_jobs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of runs, jobs and failing jobs in the dashboard's history window for each date."""
    views = create_views(spark, data_dir)
    return workload.estimate_active_jobs(views.recorded, views.rules)


def run_lineage_roots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Trace each run through its parent flows to its root run."""
    return lineage.run_lineage_roots(
        create_views(spark, data_dir).snapshot(now, ["job_parameters"])
    )


def job_failure_coverage(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report whether each failed job run has a calling flow that also failed and so raises an incident."""
    views = create_views(spark, data_dir)
    return lineage.job_failure_coverage(
        views.snapshot(now, ["status", "job_parameters"]), views.registry
    )
