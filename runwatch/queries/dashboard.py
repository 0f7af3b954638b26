"""Queries for the dashboard's reports, cards, charts and panels."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE, RUNNING
from runwatch.operators import dashboard, reports
from runwatch.plans import maintenance, monitor, recheck, serving
from runwatch.queries.common import AS_OF, create_scratch_store, create_views
from runwatch.settings import FLOW, PLATFORMS
from runwatch.sources.scratch import materialize, new_scratch_path
from runwatch.sources.store import StateStore


def recent_history(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the archived runs within the reporting window."""
    views = create_views(spark, data_dir)
    return reports.filter_recent_history(views.history, now, views.rules)


def started_jobs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the ids of the flows and jobs that count as started today."""
    views = create_views(spark, data_dir)
    return reports.get_started_jobs(views.runs, now, views.rules)


def job_report(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return both registries in a common schema, flagging jobs that have not started today."""
    return create_views(spark, data_dir).job_report(now)


def run_report(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return live runs and a week of history in local time, with duration and a long-running flag."""
    return create_views(spark, data_dir).run_report(now)


def run_report_by_instance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the run report, comparing each run only with the estimates registered for its own instance."""
    views = create_views(spark, data_dir)
    return reports.run_report(
        views.timed_runs(now), views.registry, views.rules, match_instance=True
    )


def failure_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return open failures from the failure log and a week of archived failures, in local time."""
    return create_views(spark, data_dir).failure_report(now)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish the four dashboard datasets together and summarize each published dataset."""
    published = maintenance.refresh_dashboard(
        StateStore(spark, data_dir), new_scratch_path(spark, "dashboard"), now
    )
    return maintenance.summarize_dashboard(published.read)


def dashboard_views(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Expose the four datasets as catalog views and summarize each before and after one monitor and recheck cycle."""
    store = create_scratch_store(spark, data_dir)
    database = "runwatch_trial"
    serving.serve_dashboard(store, database, now)

    def summarize_stage(stage: str) -> DataFrame:
        counts = maintenance.summarize_dashboard(
            lambda name: spark.table(f"{database}.{name}")
        )
        return materialize(counts.select(F.lit(stage).alias("stage"), "*"))

    before = summarize_stage("before")
    for platform in PLATFORMS:
        monitor.run_cycle(store, platform, now)
    recheck.run_recheck(store, now)
    return before.union(summarize_stage("after"))


def status_kpis(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return running, completed, failed and not-started counts for the local day, by platform and product."""
    views = create_views(spark, data_dir)
    return dashboard.status_kpis(
        views.timed_runs(now), views.job_report(now), now, views.rules
    )


def status_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status dimension with live run counts, including stored statuses missing from the dimension."""
    store = StateStore(spark, data_dir)
    return dashboard.status_slicer(store.read("status_dim"), store.read("runs"))


def daily_trends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count runs, long-running runs and failures per local date."""
    views = create_views(spark, data_dir)
    return dashboard.daily_trends(
        views.timed_runs(now), views.failure_report(now), views.registry, views.rules
    )


def run_details(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    platforms: Collection[str] | None = (FLOW,),
    products: Collection[str] | None = None,
    statuses: Collection[str] | None = (FAILURE, RUNNING),
) -> DataFrame:
    """Return runs with job name, product and URLs. Defaults to failed and running flows across all products."""
    views = create_views(spark, data_dir)
    return dashboard.run_details(
        views.timed_runs(now), views.registry, platforms, products, statuses
    )


def long_running_panel(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return long-running runs with their estimate and overrun, ranked by descending overrun."""
    views = create_views(spark, data_dir)
    return dashboard.long_running_panel(
        views.timed_runs(now), views.registry, views.rules
    )


def cycle_counts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the work items and recovered runs for one tick, per platform and in total."""
    views = create_views(spark, data_dir)
    return dashboard.cycle_counts(
        views.worklist(now), views.open_failures(now), views.repairs(now)
    )
