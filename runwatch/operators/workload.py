"""Workload metrics: concurrency, duration percentiles, estimate calibration and alert delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    FAILED_STATUSES,
    SUCCESS,
    is_long_running,
    status_in,
)
from runwatch.functions.times import local_date, minutes_between, seconds_between
from runwatch.operators.ordered import totals_before
from runwatch.schemas import JOB_KEY
from runwatch.settings import DEFAULT_RULES, Rules

# Percentiles have a relative rank error of at most 1/2000; distinct counts have a standard error of about 0.8%.
PERCENTILE_ACCURACY = 2000
SKETCH_BITS = 14


def get_successful_runs(runs: DataFrame, keys: Sequence[str] = JOB_KEY) -> DataFrame:
    """Return distinct successful runs with non-null keys and timestamps, and ``end_time >= start_time``."""
    successful = runs.filter(
        status_in(SUCCESS) & (F.col("end_time") >= F.col("start_time"))
    )
    return (
        successful.select(*keys, "run_id", "start_time", "end_time").dropna().distinct()
    )


def compute_instance_concurrency(runs: DataFrame) -> DataFrame:
    """Compute the number of runs started and the peak concurrency at those starts, per instance and UTC date."""
    intervals = _get_run_intervals(runs, ["instance"])
    deltas = (
        intervals.select(
            "instance",
            F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("at", "step"),
        )
        .groupBy("instance", "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("started"),
        )
    )
    running_totals = totals_before(
        deltas, ["instance"], ["at"], {"before": (F.sum, F.col("change"))}
    )
    concurrency = F.coalesce("before", F.lit(0)) + F.col("change")
    return (
        running_totals.filter(F.col("started") > 0)
        .groupBy("instance", F.to_date("at").alias("start_date"))
        .agg(
            F.sum("started").alias("runs_started"),
            F.max(concurrency).alias("peak_runs"),
            F.min_by("at", F.struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that overlap an earlier run of the same job, indicating a duplicate trigger or too tight a schedule.

    Each row includes the earlier run that ended last and the overlap in seconds.
    """
    latest_end_agg = {"earlier": (F.max, F.struct("end", "run_id"))}
    intervals = _get_run_intervals(runs, JOB_KEY)
    with_earlier_run = totals_before(
        intervals, JOB_KEY, ["start", "run_id"], latest_end_agg
    )
    return with_earlier_run.filter(F.col("start") < F.col("earlier.end")).select(
        *JOB_KEY,
        "run_id",
        F.col("start").alias("start_time"),
        F.col("earlier.run_id").alias("earlier_run_id"),
        seconds_between("start", F.least("end", "earlier.end")).alias(
            "overlap_seconds"
        ),
    )


def compute_estimate_calibration(
    runs: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each registered job's estimated duration with its exact median and p90, and count long-running flags.

    Percentiles are computed from a histogram of whole minutes, whose size does not grow with the number of runs.
    """
    minutes, count = F.col("minutes"), F.col("count")
    histogram = (
        get_successful_runs(runs)
        .groupBy(*JOB_KEY, minutes_between("start_time", "end_time").alias("minutes"))
        .count()
    )
    job_window = Window.partitionBy(*JOB_KEY)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(count).over(job_window.orderBy(minutes)),
            "total": F.sum(count).over(job_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, minutes))

    estimates = registry.groupBy(*JOB_KEY).agg(
        F.max("estimated_duration").alias("estimated_duration")
    )
    flagged_count = F.when(
        is_long_running(minutes, F.col("estimated_duration"), rules), count
    ).otherwise(0)
    return (
        cumulative.join(estimates, JOB_KEY)
        .groupBy(*JOB_KEY, "estimated_duration")
        .agg(
            F.sum(count).alias("run_count"),
            percentile(50).alias("median_minutes"),
            percentile(90).alias("p90_minutes"),
            F.sum(flagged_count).alias("flagged_count"),
        )
    )


def compute_duration_percentiles(history: DataFrame) -> DataFrame:
    """Approximate duration percentiles of successful runs, in seconds, per instance and overall (null instance)."""
    duration_seconds = seconds_between("start_time", "end_time")
    grouped = get_successful_runs(history, ["instance"]).rollup("instance")
    return grouped.agg(
        F.count("*").alias("run_count"),
        *_percentile_columns(duration_seconds, 50, 95, 99),
    )


def compute_alert_delay_percentiles(
    alert_log: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute percentiles of the delay in seconds between a run's end and its first alert, per local day."""
    first_alerts = (
        alert_log.groupBy("run_id")
        .agg(F.min("created_at").alias("alerted_at"))
        .dropna()
    )
    end_times = runs.groupBy("run_id").agg(F.max("end_time").alias("ended_at")).dropna()
    delay = seconds_between("ended_at", "alerted_at")
    return (
        first_alerts.join(end_times, "run_id")
        .groupBy(local_date("alerted_at", rules).alias("local_day"))
        .agg(
            F.count("*").alias("alert_count"),
            F.max(delay).alias("max_seconds"),
            *_percentile_columns(delay, 50, 95),
        )
    )


def estimate_active_jobs(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the distinct runs, jobs and failing jobs in the trailing report window of each recorded date.

    Rows are aggregated once into mergeable HyperLogLog sketches per date; only the sketches are replicated per window.
    """
    id_columns = {
        "distinct_runs": F.col("run_id"),
        "distinct_jobs": F.col("job_id"),
        "failing_jobs": F.when(status_in(*FAILED_STATUSES), F.col("job_id")),
    }
    # HLL sketches skip empty strings, so add a prefix to ensure empty ids are counted.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit("#"), id_column), SKETCH_BITS).alias(name)
        for name, id_column in id_columns.items()
    )
    daily_sketches = (
        runs.dropna(subset="as_of_date")
        .groupBy("as_of_date")
        .agg(F.count("*").alias("rows"), *sketches)
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(rules.history_days)))
        )
        .groupBy(F.date_add("as_of_date", "age").alias("as_of_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def _get_run_intervals(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest ``start`` and latest ``end`` of each run with a positive duration."""
    return (
        runs.filter(F.col("end_time") > F.col("start_time"))
        .dropna(subset=[*keys, "run_id"])
        .groupBy(*keys, "run_id")
        .agg(F.min("start_time").alias("start"), F.max("end_time").alias("end"))
    )


def _percentile_columns(seconds: Column, *percents: int) -> list[Column]:
    values = F.percentile_approx(
        seconds, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        values[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percents)
    ]
