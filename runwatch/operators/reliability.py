"""Reliability metrics: recovery times, failure streaks, scorecards, error groups and task failure hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILED_STATUSES, FAILURE, SUCCESS, status_in
from runwatch.functions.text import non_empty, fill_null, error_signature
from runwatch.functions.times import SECOND, local_date, seconds_between
from runwatch.operators.keyed import lookup, split_hot_keys, union_all
from runwatch.operators.ordered import totals_before, with_next_run
from runwatch.schemas import JOB_KEY, PLATFORM_JOB_KEY
from runwatch.settings import DEFAULT_RULES, Rules
from runwatch.sources.feeds import parse_task_outcomes
from runwatch.sources.scratch import materialize


def compute_time_to_recovery(snapshot: DataFrame) -> DataFrame:
    """For each failure, find the job's next successful run and the time until that run ended."""
    finished_df = snapshot.filter(
        F.col("status").isin(SUCCESS, FAILURE) & F.col("end_time").isNotNull()
    )
    runs = materialize(
        finished_df.select(
            *PLATFORM_JOB_KEY, "run_id", "status", "start_time", "end_time"
        )
    )
    failures = runs.filter(F.col("status") == FAILURE).select(
        *PLATFORM_JOB_KEY, "run_id", F.col("end_time").alias("failed_at")
    )
    successes = runs.filter(F.col("status") == SUCCESS).select(
        *PLATFORM_JOB_KEY, "run_id", "start_time", "end_time"
    )
    return with_next_run(failures, successes, PLATFORM_JOB_KEY, "failed_at").select(
        "platform",
        "run_id",
        *JOB_KEY,
        "failed_at",
        F.col("next_run.run_id").alias("recovered_by"),
        F.col("next_run.end_time").alias("recovered_at"),
        seconds_between("failed_at", "next_run.end_time").alias("recovery_seconds"),
    )


def failure_streaks(recorded: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive failed runs, and flag those that are still ongoing.

    Runs with the same number of preceding successes form one group: a streak and the success, if any,
    that ends it. Most runs are neither, so a single shuffle by job filters them out before the running
    count. Jobs with hot keys skip that step, which would put all of a job's runs into one task.
    """
    failed = F.col("failed")
    hot_key_runs, other_runs = map(
        _select_finished_runs, split_hot_keys(recorded, JOB_KEY)
    )
    deduped_df = hot_key_runs.groupBy(*JOB_KEY, "run_id").agg(
        F.min("start").alias("start"), F.bool_or(failed).alias("failed")
    )
    # Materialize so that choosing the range boundaries does not recompute the runs.
    runs = materialize(union_all([deduped_df, _get_streak_runs(other_runs)]))
    numbered_runs = totals_before(
        runs, JOB_KEY, ["start", "run_id"], {"successes": (F.sum, F.when(~failed, 1))}
    )
    streaks = numbered_runs.groupBy(*JOB_KEY, "successes").agg(
        F.min_by("run_id", F.struct("start", "run_id")).alias("first_run_id"),
        F.min("start").alias("first_start"),
        F.max(F.when(failed, F.col("start"))).alias("last_start"),
        F.count_if(failed).alias("run_count"),
        F.bool_and(failed).alias("ongoing"),
    )
    return streaks.filter(F.col("run_count") >= 2).drop("successes")


def compute_product_reliability(
    recorded: DataFrame,
    incident_log: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate finished runs, failure rate and incidents per data product and local week."""

    def week_start(time_column: str) -> Column:
        return F.trunc(local_date(time_column, rules), "week").alias("week_start")

    runs = recorded.filter(status_in(SUCCESS, *FAILED_STATUSES)).select(
        *JOB_KEY,
        week_start("start_time"),
        F.col("run_id").alias("item"),
        (~status_in(SUCCESS)).alias("failed"),
    )
    incidents = incident_log.select(
        *JOB_KEY, week_start("created_at"), F.col("incident").alias("item")
    )
    events = union_all([runs, incidents]).dropna(subset=["week_start", "item"])
    products = registry.groupBy(*JOB_KEY).agg(
        F.min(non_empty("data_product")).alias("data_product")
    )
    product = fill_null("data_product", rules.unknown_product).alias("data_product")
    deduped_events = (
        lookup(events, products, JOB_KEY, "left", spread_by=["item"])
        .groupBy(product, "week_start", F.isnotnull("failed").alias("is_run"), "item")
        .agg(F.bool_or("failed").alias("failed"))
    )
    finished_count = F.count_if("is_run")
    failed_count = F.count_if("failed")
    return deduped_events.groupBy("data_product", "week_start").agg(
        finished_count.alias("finished_runs"),
        failed_count.alias("failed_runs"),
        F.try_divide(failed_count, finished_count).alias("failure_rate"),
        F.count_if(~F.col("is_run")).alias("incidents"),
    )


def compute_status_transitions(observations: DataFrame) -> DataFrame:
    """Count transitions between run statuses, with the mean time spent in the previous status."""
    order_by = ["observed_at", "poll_id", "position"]

    def with_previous(df: DataFrame) -> DataFrame:
        return totals_before(
            df,
            ["run_id", "platform"],
            order_by,
            {"previous": (F.max, F.struct(*order_by, "status"))},
        )

    statuses = (
        observations.dropna(subset="status")
        .select("platform", "run_id", *order_by, "status")
        .distinct()
    )
    status_changes = (
        with_previous(statuses)
        .filter(~F.col("status").eqNullSafe(F.col("previous.status")))
        .drop("previous")
    )
    duration_micros = F.unix_micros("observed_at") - F.unix_micros(
        "previous.observed_at"
    )
    return (
        with_previous(status_changes)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            "platform",
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("run_id").alias("run_count"),
            (F.avg(duration_micros) / SECOND).alias("mean_seconds"),
        )
    )


def get_known_failures(failure_log: DataFrame, history: DataFrame) -> DataFrame:
    """Union logged failures and archived failed runs across all dates. Only logged failures have an error code."""
    columns = [*JOB_KEY, "run_id", "error_message", "as_of_date"]
    archived_failures = history.filter(status_in(*FAILED_STATUSES)).select(*columns)
    return union_all([failure_log.select(*columns, "error_code"), archived_failures])


def group_by_error_signature(failures: DataFrame) -> DataFrame:
    """Group failures by their error message headline, ignoring numbers, case and whitespace."""
    return failures.groupBy(error_signature("error_message").alias("signature")).agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct("job_id").alias("job_count"),
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
    )


def find_task_failure_hotspots(snapshot: DataFrame) -> DataFrame:
    """Return tasks that failed at least once, with their failure rate across the runs that include them."""
    task_keys = [*JOB_KEY, "task_key"]
    task_outcomes = snapshot.select(
        *JOB_KEY, "run_id", F.inline(parse_task_outcomes(F.col("tasks")))
    )
    return (
        task_outcomes.groupBy(*task_keys, "run_id")
        .agg(F.bool_or("failed").alias("failed"))
        .groupBy(*task_keys)
        .agg(F.count("*").alias("run_count"), F.count_if("failed").alias("failed_runs"))
        .filter(F.col("failed_runs") > 0)
        .withColumn("failure_rate", F.col("failed_runs") / F.col("run_count"))
    )


def _select_finished_runs(recorded: DataFrame) -> DataFrame:
    return (
        recorded.filter(status_in(SUCCESS, *FAILED_STATUSES))
        .dropna(subset=[*JOB_KEY, "run_id", "start_time"])
        .select(
            *JOB_KEY,
            "run_id",
            F.col("start_time").alias("start"),
            (~status_in(SUCCESS)).alias("failed"),
        )
    )


def _get_streak_runs(runs: DataFrame) -> DataFrame:
    """Return one row per finished run that belongs to or ends a streak. All windows share one shuffle by job."""
    failed = F.col("failed")
    # Put the highest-cardinality column first, because a sort resolves most comparisons on its first key's prefix.
    run_window = Window.partitionBy("run_id", *JOB_KEY).orderBy("start")
    job_window = Window.partitionBy("job_id", "instance").orderBy("start", "run_id")
    any_failed = F.bool_or(failed).over(
        run_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked_df = runs.repartition(*JOB_KEY).withColumns(
        {"failed": any_failed, "copy": F.row_number().over(run_window)}
    )
    second_prev_failed, prev_failed, next_failed = (
        expr.over(job_window)
        for expr in (F.lag(failed, 2), F.lag(failed), F.lead(failed))
    )
    is_streak_run = (failed & (prev_failed | next_failed)) | (
        second_prev_failed & prev_failed
    )
    return (
        ranked_df.filter(F.col("copy") == 1)
        .withColumn("needed", is_streak_run)
        .filter("needed")
        .select(*runs.columns)
    )
