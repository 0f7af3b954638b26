"""Queries for the dashboard's cards, charts, filters and panels.

Results are consistent with the run report, but are built from `reports.timed_runs` and deduplicated
or pre-aggregated registrations, so duplicate registrations never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    FAILED_STATUSES,
    NOT_STARTED,
    ACTIVE_STATUSES,
    SUCCESS,
    status_in,
)
from runwatch.functions.times import DAY, MINUTE, instant, local_date, add_micros
from runwatch.operators.keyed import lookup, lookup_in_large, union_all
from runwatch.operators.ordered import compute_descending_ranks
from runwatch.operators.reports import get_dashboard_jobs, ran_too_long
from runwatch.settings import DEFAULT_RULES, PLATFORMS, Rules
from runwatch.sources.scratch import materialize


def status_kpis(
    timed_runs: DataFrame, jobs: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count today's runs by outcome and the jobs not yet started, per platform and product in the job report."""
    group_by = ["platform", "data_product"]
    card_statuses = {
        "running": ACTIVE_STATUSES,
        "completed": (SUCCESS,),
        "failed": FAILED_STATUSES,
    }
    card = F.coalesce(
        *(
            F.when(status_in(*statuses), name)
            for name, statuses in card_statuses.items()
        )
    )
    job_groups = jobs.select(*group_by, "job_id", "not_started_flag").distinct()
    midnight = add_micros(
        local_date(instant(now), rules).cast("timestamp"),
        -rules.local_offset_minutes * MINUTE,
    )
    runs = (
        timed_runs.filter(
            (F.col("start_time") >= midnight)
            & (F.col("start_time") < add_micros(midnight, DAY))
        )
        .select(F.trim("job_id").alias("job_id"), "run_id", card.alias("card"))
        .dropna()
    )
    not_started_card = F.when(F.col("not_started_flag") == "Y", "not_started")
    card_items = [
        lookup_in_large(runs, job_groups, ["job_id"], "inner").select(
            *group_by, "card", F.col("run_id").alias("item")
        ),
        job_groups.select(
            *group_by, not_started_card.alias("card"), F.col("job_id").alias("item")
        ),
    ]
    counts = (
        F.count_if(F.col("card") == name).alias(name)
        for name in (*card_statuses, "not_started")
    )
    return union_all(card_items).distinct().groupBy(*group_by).agg(*counts)


def status_slicer(status_dim: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every status in the dimension or run table, with its description and live run count."""
    status = F.upper("status").alias("status")
    dim_statuses = status_dim.dropna(subset="status").select(
        status, "status_desc", F.lit(True).alias("listed")
    )
    run_statuses = runs.select(status, F.lit(False).alias("listed"))
    return (
        union_all([dim_statuses, run_statuses])
        .groupBy("status")
        .agg(
            F.min("status_desc").alias("status_desc"),
            F.bool_or("listed").alias("in_dimension"),
            F.count_if(~F.col("listed")).alias("run_count"),
        )
    )


def daily_trends(
    timed_runs: DataFrame,
    failures: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count run report rows (total and long-running) and failure report rows per local date."""
    weight = F.coalesce("registrations", F.lit(1))
    runs = _with_counted_estimates(timed_runs, registry, "left").select(
        "report_date",
        weight.alias("run_count"),
        F.when(ran_too_long(rules), weight).alias("long_running_count"),
    )
    combined = union_all(
        [runs, failures.select("report_date", F.lit(1).alias("failure_count"))]
    )
    count_columns = ("run_count", "long_running_count", "failure_count")
    return combined.groupBy("report_date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_columns)
    )


def run_details(
    timed_runs: DataFrame,
    registry: DataFrame,
    platforms: Collection[str] | None = None,
    products: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
) -> DataFrame:
    """Return distinct runs with their job's name, product and URL. Filters set to None are not applied."""
    run_columns = [
        "run_id",
        "status",
        "start_local",
        "end_local",
        "duration_minutes",
        "run_url",
    ]
    job_columns = ["platform", "job_name", "data_product", "job_url"]
    runs = timed_runs.select(F.trim("job_id").alias("job_id"), *run_columns)
    details = lookup(
        runs,
        get_dashboard_jobs(registry).select("job_id", *job_columns).distinct(),
        ["job_id"],
        "left",
    )
    if platforms is not None:
        details = details.filter(F.col("platform").isin(*platforms))
    if products is not None:
        details = details.filter(F.col("data_product").isin(*products))
    if statuses is not None:
        details = details.filter(status_in(*(status.upper() for status in statuses)))
    return details.distinct()


def long_running_panel(
    timed_runs: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return runs flagged as long-running, ranked by overrun in descending order.

    Ranks are computed from the count of each distinct overrun, which avoids sorting the runs.
    """
    display_columns = [
        "run_id",
        "status",
        "start_local",
        "duration_minutes",
        "estimated_duration",
    ]
    overrun = F.col("duration_minutes") - F.col("estimated_duration")
    long_runs = materialize(
        _with_counted_estimates(timed_runs, registry, "inner")
        .filter(ran_too_long(rules))
        .select(
            F.trim("job_id").alias("job_id"),
            *display_columns,
            overrun.alias("overrun_minutes"),
        )
        .distinct()
    )
    ranks = compute_descending_ranks(long_runs, "overrun_minutes").withColumnRenamed(
        "rank", "overrun_rank"
    )
    return lookup(long_runs, ranks, ["overrun_minutes"]).select(
        *long_runs.columns, "overrun_rank"
    )


def cycle_counts(
    worklist: DataFrame, failures: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Count monitor and recheck work items per platform, with a grand total labeled ``all``."""
    kinds = ("due_slots", "open_runs", "failures_checked", "recovered")
    work_kind = F.when(F.col("status") == NOT_STARTED, "due_slots").otherwise(
        "open_runs"
    )
    all_platforms = worklist.sparkSession.range(1).select(
        F.explode(F.lit(list(PLATFORMS))).alias("platform")
    )
    items = [
        worklist.select("platform", work_kind.alias("kind")),
        failures.select("platform", F.lit("failures_checked").alias("kind")),
        repairs.select("platform", F.lit("recovered").alias("kind")),
        all_platforms,
    ]
    counts = (
        union_all(items)
        .rollup("platform")
        .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    )
    return counts.select(
        F.coalesce("platform", F.lit("all")).alias("platform"),
        (F.col("due_slots") + F.col("open_runs")).alias("work_items"),
        *kinds,
    )


def _with_counted_estimates(
    timed_runs: DataFrame, registry: DataFrame, how: str
) -> DataFrame:
    estimates = (
        get_dashboard_jobs(registry)
        .groupBy("job_id", "estimated_duration")
        .agg(F.count("*").alias("registrations"))
    )
    return lookup(
        timed_runs, estimates, ["job_id"], how, spread_by=["run_id", "start_time"]
    )
