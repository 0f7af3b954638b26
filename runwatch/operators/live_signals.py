"""Monitoring signals computed directly from run observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    FAILURE,
    QUEUED,
    RUNNING,
    UNKNOWN,
    is_long_running,
)
from runwatch.functions.text import fill_null
from runwatch.functions.times import MINUTE, minutes_between, period_index, add_micros
from runwatch.operators.keyed import lookup
from runwatch.schemas import PLATFORM_JOB_KEY, get_table_columns
from runwatch.settings import DEFAULT_RULES, Rules

INSTANCE_KEY = ["platform", "instance"]
HOUR_KEY = [*INSTANCE_KEY, "hour_start", "status"]
_RUN_KEY = [*PLATFORM_JOB_KEY, "run_id"]


def active_run_observations(observations: DataFrame) -> DataFrame:
    """Return observations of queued and running runs, with their ``age`` in minutes."""
    age = minutes_between("start_time", "observed_at").alias("age")
    return observations.filter(F.col("status").isin(RUNNING, QUEUED)).select(
        *_RUN_KEY, "observed_at", age
    )


def overdue_runs(
    active_observations: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return runs observed active past their tiered duration limit, with the time first flagged and maximum age."""
    estimates = registry.groupBy(*PLATFORM_JOB_KEY).agg(
        F.max("estimated_duration").alias("estimated_duration")
    )
    return merge_overdue_runs(
        lookup(
            active_observations,
            estimates,
            PLATFORM_JOB_KEY,
            spread_by=["run_id", "observed_at"],
        )
        .filter(is_long_running(F.col("age"), F.col("estimated_duration"), rules))
        .withColumnsRenamed({"observed_at": "flagged_at", "age": "longest_minutes"})
    )


def merge_overdue_runs(overdue: DataFrame) -> DataFrame:
    """Aggregate overdue records into one row per run."""
    return overdue.groupBy(*_RUN_KEY).agg(
        F.max("estimated_duration").alias("estimated_duration"),
        F.min("flagged_at").alias("flagged_at"),
        F.max("longest_minutes").alias("longest_minutes"),
    )


def status_observations(observations: DataFrame) -> DataFrame:
    """Return the run, status and UTC hour of each observation, without deduplicating."""
    hourly_columns = {
        "hour_start": F.date_trunc("hour", "observed_at"),
        "status": fill_null("status", UNKNOWN),
    }
    return observations.withColumns(hourly_columns).select(
        *get_table_columns("status_sightings")
    )


def hourly_status(observations: DataFrame) -> DataFrame:
    """Compute exact observation and run counts per instance, hour and status from distinct `status_observations`."""
    return observations.groupBy(*HOUR_KEY).agg(
        F.count("*").alias("observations"),
        F.count_distinct("run_id").alias("run_count"),
    )


def select_failure_events(observations: DataFrame) -> DataFrame:
    """Return observations of failed runs, without deduplicating."""
    return observations.filter(F.col("status") == FAILURE).select(
        *get_table_columns("failure_sightings")
    )


def aggregate_failure_periods(
    failure_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each instance's first and last failure time per period of one burst gap. No period spans two bursts."""
    return failure_events.groupBy(*INSTANCE_KEY, _period_column(rules)).agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )


def label_bursts(periods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize periods into bursts, setting ``burst`` to the first period of each burst.

    The window has one row per period, so its size depends on the time range rather than the failure count.
    """
    window = Window.partitionBy(*INSTANCE_KEY).orderBy("period")
    gap_end = add_micros(
        F.lag("last_seen").over(window), rules.burst_gap_minutes * MINUTE
    )
    burst_start = F.when(F.col("first_seen") < gap_end, None).otherwise(F.col("period"))
    return periods.withColumn("burst", burst_start).withColumn(
        "burst", F.max("burst").over(window)
    )


def failure_bursts(
    failure_events: DataFrame, burst_labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bursts in which at least two flows or jobs failed, keyed by their first period."""
    join_keys = [*INSTANCE_KEY, "period"]
    return (
        lookup(
            failure_events.select("*", _period_column(rules)),
            burst_labels.select(*join_keys, "burst"),
            join_keys,
        )
        .groupBy(*INSTANCE_KEY, F.col("burst").alias("period"))
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("job_id").alias("job_count"),
        )
        .filter(F.col("job_count") >= 2)
    )


def _period_column(rules: Rules) -> Column:
    return period_index("observed_at", rules.burst_gap_minutes * MINUTE).alias("period")
