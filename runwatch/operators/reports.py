"""Build the dashboard's job, run and failure reports, in local time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    FAILED_STATUSES,
    ACTIVE_STATUSES,
    is_long_running,
    status_in,
)
from runwatch.functions.text import to_yn_flag
from runwatch.functions.times import (
    instant,
    local_date,
    local_slot,
    local_time,
    minutes_between,
)
from runwatch.operators.keyed import lookup, lookup_in_large, union_all
from runwatch.operators.schedule import filter_current_runs
from runwatch.schemas import JOB_KEY, get_table_columns
from runwatch.settings import DEFAULT_RULES, FLOW, Rules

# Sentinels: the duration of a logged failure with no valid end time, and the date of an unset (epoch) end time.
UNKNOWN_DURATION = -1
_UNSET_DATE = date(1970, 1, 1)


def filter_recent_history(
    history: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return archived runs recorded no earlier than ``history_days`` before today."""
    return history.filter(
        F.col("as_of_date") >= F.date_sub(F.to_date(instant(now)), rules.history_days)
    )


def get_started_jobs(
    runs: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct ids of jobs that have a current run of any status."""
    return (
        filter_current_runs(runs, now, rules.report_carry_from)
        .select("job_id")
        .dropna()
        .distinct()
    )


def get_dashboard_jobs(registry: DataFrame) -> DataFrame:
    """Format registrations for the dashboard: trim ids, use the job type as the platform, and name flows by id."""
    return registry.withColumns(
        {
            "job_id": F.trim("job_id"),
            "platform": F.col("job_type"),
            "job_name": F.when(F.col("platform") == FLOW, F.col("job_id")).otherwise(
                F.col("job_name")
            ),
        }
    )


def job_report(
    registry: DataFrame, runs: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List all registrations, tracked or not, flagging those whose job id has no current run in any instance."""
    started_jobs = get_started_jobs(runs, now, rules).withColumn("started", F.lit(True))
    joined_df = lookup_in_large(
        get_dashboard_jobs(registry),
        started_jobs,
        ["job_id"],
        "left",
        spread_by=["instance", "job_url"],
    )
    return joined_df.withColumn(
        "not_started_flag", to_yn_flag(F.isnull("started"))
    ).select(*get_table_columns("job_report"))


def timed_runs(
    runs: DataFrame, history: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union live runs and recent history with local times and durations, measuring unfinished live runs to ``now``."""
    is_unfinished = F.isnull("end_time") | status_in(*ACTIVE_STATUSES)
    live_runs = runs.withColumns(
        {
            "measured_to": F.when(is_unfinished, instant(now)).otherwise(
                F.col("end_time")
            ),
            "schedule_local": local_slot(F.trim("schedule"), rules),
        }
    )
    archived_runs = filter_recent_history(history, now, rules).withColumn(
        "measured_to", F.col("end_time")
    )
    duration = minutes_between("start_time", "measured_to")
    return union_all([live_runs, archived_runs]).withColumns(
        {"duration_minutes": duration, **_local_time_columns(rules)}
    )


def attach_estimates(
    runs: DataFrame, registry: DataFrame, match_instance: bool = False
) -> DataFrame:
    """Left join estimated durations onto runs, producing one row per matching registration."""
    join_keys = JOB_KEY if match_instance else ["job_id"]
    estimates = get_dashboard_jobs(registry).select(*join_keys, "estimated_duration")
    return lookup(
        runs, estimates, join_keys, "left", spread_by=["run_id", "start_time"]
    )


def ran_too_long(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the long-running predicate for rows with ``duration_minutes`` and ``estimated_duration``."""
    return is_long_running(
        F.col("duration_minutes"), F.col("estimated_duration"), rules
    )


def run_report(
    runs: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    match_instance: bool = False,
) -> DataFrame:
    """Add the long-running flag to the output of `timed_runs`, with one row per registration of the run's job.

    ``match_instance`` also joins on instance, so a job id shared by two instances does not duplicate its runs.
    """
    runs_with_estimates = attach_estimates(runs, registry, match_instance)
    display_columns = {
        "job_id": F.trim("job_id"),
        "long_running_flag": to_yn_flag(ran_too_long(rules)),
    }
    return runs_with_estimates.withColumns(display_columns).select(
        *get_table_columns("run_report")
    )


def failure_report(
    failure_log: DataFrame,
    history: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List all logged failures and recent archived failures. The schedule stays in UTC."""
    duration = minutes_between("start_time", "end_time")
    has_end_time = F.to_date("end_time") != _UNSET_DATE
    logged_df = failure_log.withColumns(
        {
            "schedule_utc": F.col("schedule"),
            "duration_minutes": F.when(has_end_time, duration).otherwise(
                UNKNOWN_DURATION
            ),
        }
    )
    archived_df = (
        filter_recent_history(history, now, rules)
        .filter(status_in(*FAILED_STATUSES))
        .withColumns({"failed_time": F.col("end_time"), "duration_minutes": duration})
    )
    display_columns = {
        "job_id": F.trim("job_id"),
        "failed_local": local_time("failed_time", rules),
        **_local_time_columns(rules),
    }
    return (
        union_all([logged_df, archived_df])
        .withColumns(display_columns)
        .select(*get_table_columns("failure_report"))
    )


def _local_time_columns(rules: Rules) -> dict[str, Column]:
    return {
        "report_date": local_date("start_time", rules),
        "start_local": local_time("start_time", rules),
        "end_local": local_time("end_time", rules),
    }
