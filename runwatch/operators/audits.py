"""Checks on the monitor itself: its registrations, its coverage, its stored state and its notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILED_STATUSES, FAILURE, status_in
from runwatch.functions.times import is_slot, local_date
from runwatch.operators.keyed import anti_join, first_per_key, lookup, union_all
from runwatch.operators.registry import is_tracked, tracked_jobs
from runwatch.schemas import JOB_KEY, PLATFORM_JOB_KEY
from runwatch.settings import DEFAULT_RULES, JOB, Rules


def registry_audit(registry: DataFrame, products: DataFrame) -> DataFrame:
    """Per job and problem, how many registrations would make the monitor miss, double or misroute runs."""
    problems = {
        "padded_id": F.col("job_id") != F.trim("job_id"),
        "no_schedule": F.isnull("schedule"),
        "bad_slot": F.exists(
            F.split("schedule", ","), lambda token: ~is_slot(F.trim(token))
        ),
        "unconfigured_product": F.isnull("configured"),
        "no_estimate": F.coalesce("estimated_duration", F.lit(0)) < 1,
    }
    configured = products.select("data_product", F.lit(True).alias("configured"))
    per_job = (
        lookup(registry, configured, ["data_product"], "left", spread_by=JOB_KEY)
        .groupBy(*PLATFORM_JOB_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(found).alias(name) for name, found in problems.items()),
        )
    )
    per_id = registry.groupBy("job_id").agg(
        (F.min("instance") != F.max("instance")).alias("shared")
    )
    rows = F.col("rows")
    return (
        lookup(
            per_job, per_id.filter("shared"), ["job_id"], "left", spread_by=["instance"]
        )
        .withColumns(
            {
                "repeated": F.when(rows > 1, rows),
                "shared_id": F.when(F.col("shared"), rows),
            }
        )
        .unpivot(
            PLATFORM_JOB_KEY,
            ["repeated", "shared_id", *problems],
            "problem",
            "registrations",
        )
        .filter(F.col("registrations") > 0)
    )


def unwatched_jobs(snapshot: DataFrame, registry: DataFrame) -> DataFrame:
    """The jobs that have runs on a platform but no tracked registration."""
    seen = snapshot.groupBy(*PLATFORM_JOB_KEY).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("status") == FAILURE).alias("failure_count"),
        F.max("start_time").alias("last_start"),
    )
    registered = registry.groupBy(*PLATFORM_JOB_KEY).agg(
        F.count_if(is_tracked()).alias("tracked")
    )
    reason = F.when(F.isnull("tracked"), "unregistered").when(
        F.col("tracked") == 0, "not_tracked"
    )
    return (
        seen.join(registered, PLATFORM_JOB_KEY, "left")
        .select(
            *PLATFORM_JOB_KEY,
            reason.alias("reason"),
            "run_count",
            "failure_count",
            "last_start",
        )
        .dropna(subset="reason")
    )


def unrecorded_failures(
    snapshot: DataFrame, registry: DataFrame, *known: DataFrame
) -> DataFrame:
    """Failed runs of tracked jobs whose ``run_id`` none of the ``known`` tables holds.

    The monitors record one run per slot, so a second run in a slot or a manual one can fail unseen.
    """
    tracked = tracked_jobs(registry).select(*PLATFORM_JOB_KEY).distinct()
    failed = lookup(
        snapshot.filter(F.col("status") == FAILURE),
        tracked,
        PLATFORM_JOB_KEY,
        "left_semi",
    )
    unknown = anti_join(
        failed, union_all(table.select("run_id") for table in known), ["run_id"]
    )
    return unknown.select(*PLATFORM_JOB_KEY, "run_id", "start_time", "end_time")


def state_reconciliation(
    runs: DataFrame, snapshot: DataFrame, active: DataFrame
) -> DataFrame:
    """Stored runs that differ from what their platform reports, and whether a cycle still polls them."""
    run = ["run_id", "instance"]
    state = F.struct("status", "start_time", "end_time").alias("reported")
    reported = first_per_key(
        snapshot.select(*run, "platform", state), run, ["platform"]
    )

    def differs(stored: Column, name: str) -> Column:
        return ~stored.eqNullSafe(F.col("reported")[name])

    finding = (
        F.when(F.isnull("reported"), "not_reported")
        .when(differs(F.upper("status"), "status"), "status")
        .when(differs(F.col("start_time"), "start_time"), "start_time")
        .when(differs(F.col("end_time"), "end_time"), "end_time")
    )
    found = (
        runs.join(reported, run, "left")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    polled = active.select("run_id", F.lit(True).alias("polled")).distinct()
    return found.join(polled, "run_id", "left").select(
        "run_id",
        "job_id",
        "instance",
        "finding",
        F.col("status").alias("stored_status"),
        F.col("reported.status").alias("reported_status"),
        F.col("polled").isNotNull().alias("still_polled"),
    )


def notification_audit(
    recorded: DataFrame,
    registry: DataFrame,
    alert_log: DataFrame,
    incident_log: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Breaches of "one alert per failed job run" and "at most one incident per flow and local day"."""
    jobs = registry.filter(F.col("platform") == JOB).select(*JOB_KEY).distinct()
    failed = lookup(
        recorded.filter(status_in(*FAILED_STATUSES)), jobs, JOB_KEY, "left_semi"
    )
    mentions = [
        failed.select("run_id", F.lit(0).alias("sent")),
        alert_log.select("run_id", F.lit(1).alias("sent")),
    ]
    entries = F.col("entries")
    alerts = (
        union_all(mentions)
        .dropna(subset="run_id")
        .groupBy(F.col("run_id").alias("subject"))
        .agg(F.sum("sent").alias("entries"))
        .filter(entries != 1)
        .withColumn(
            "finding", F.when(entries == 0, "missing_alert").otherwise("repeated_alert")
        )
    )
    incidents = (
        incident_log.dropna()
        .groupBy(
            F.col("job_id").alias("subject"),
            "instance",
            local_date("created_at", rules).alias("local_day"),
        )
        .agg(F.count_distinct("incident").alias("entries"))
        .filter(entries > 1)
        .withColumn("finding", F.lit("repeated_incident"))
    )
    return union_all([alerts, incidents]).select(
        "finding", "subject", "instance", "local_day", "entries"
    )
