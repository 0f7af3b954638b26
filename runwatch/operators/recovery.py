"""Detect failures that were resolved by a manual re-run of the flow or job.

A job's failures are ordered by cutoff, and each is greedily matched to its highest-priority unmatched
re-run. Both sides have a fixed order, so this is equivalent to scanning re-runs in priority order and
matching each to the earliest unmatched failure, if eligible. That needs only running counts:

* a failure's ``turn`` is its rank in cutoff order;
* a re-run's ``reach`` is the number of failures early enough to match it;
* a re-run is matched if fewer than ``reach`` failures have already been matched.

Failures are never joined to all their candidates, so the cost stays linear even for high-volume jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE, SUCCESS, status_in
from runwatch.functions.times import instant
from runwatch.operators.keyed import lookup, union_all
from runwatch.operators.ordered import totals_before
from runwatch.operators.registry import filter_by_jobs, filter_tracked_runs
from runwatch.operators.snapshots import latest_runs
from runwatch.schemas import PLATFORM_JOB_KEY, get_table_columns
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, Rules
from runwatch.sources.scratch import materialize

# Maps run columns to the corresponding re-run columns of a repair record.
_RERUN_COLUMN_MAP = {
    "run_id": "rerun_id",
    "start_time": "rerun_start",
    "end_time": "rerun_end",
    "run_url": "rerun_url",
}


def get_todays_failures(runs: DataFrame, now: datetime | Column) -> DataFrame:
    """Return failed runs recorded on today's UTC date, with ``cutoff``, the earliest eligible re-run time."""
    failures = runs.filter(
        status_in(FAILURE) & (F.col("as_of_date") == F.to_date(instant(now)))
    )
    return failures.withColumn("cutoff", F.coalesce("end_time", "start_time")).filter(
        "cutoff IS NOT NULL"
    )


def open_failures(runs: DataFrame, registry: DataFrame, now: datetime) -> DataFrame:
    """Return today's failures of tracked jobs, one row per failure and platform."""
    failures = filter_tracked_runs(get_todays_failures(runs, now), registry)
    return failures.select(
        "platform", "run_id", "job_id", "instance", "schedule", "cutoff"
    )


def find_rerun_candidates(
    snapshot: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return successful runs missing from the run table, which implies they were triggered manually.

    A candidate's ``cutoff`` is the latest failure cutoff it can match. For jobs, only the latest
    ``rules.listed_runs`` runs of any status are considered, because that is the platform's listing limit.
    """
    flows = snapshot.filter(
        (F.col("platform") == FLOW) & (F.col("updated_at") <= F.col("seen_at"))
    )
    jobs = latest_runs(
        snapshot.filter(F.col("platform") == JOB), rules.listed_runs
    ).drop("recency")
    succeeded = flows.unionByName(jobs).filter(
        (F.col("status") == SUCCESS) & F.col("start_time").isNotNull()
    )
    cutoff = F.least("start_time", "updated_at").alias("cutoff")
    return succeeded.join(runs, "run_id", "left_anti").select(
        "seen_at", *PLATFORM_JOB_KEY, *_RERUN_COLUMN_MAP, cutoff
    )


def filter_eligible_candidates(candidates: DataFrame, failures: DataFrame) -> DataFrame:
    """Keep candidates whose cutoff is at or after their job's earliest failure cutoff."""
    min_cutoffs = failures.groupBy(*PLATFORM_JOB_KEY).agg(
        F.min("cutoff").alias("earliest")
    )
    return (
        lookup(candidates, min_cutoffs, PLATFORM_JOB_KEY)
        .filter("cutoff >= earliest")
        .drop("earliest")
    )


def recovery_timeline(failures: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union failures and candidates into one event timeline, distinguished by ``is_rerun``."""
    events = [
        failures.select(
            *PLATFORM_JOB_KEY, "run_id", "cutoff", F.lit(False).alias("is_rerun")
        ),
        candidates.select(
            *PLATFORM_JOB_KEY,
            *_RERUN_COLUMN_MAP,
            "cutoff",
            F.lit(True).alias("is_rerun"),
        ),
    ]
    return union_all(events)


def count_candidates(timeline: DataFrame) -> DataFrame:
    """Count the eligible re-runs for each failure, including those matched to other failures."""
    is_rerun = F.col("is_rerun")
    with_counts = totals_before(
        timeline.select(*PLATFORM_JOB_KEY, "run_id", "cutoff", "is_rerun"),
        PLATFORM_JOB_KEY,
        [F.desc("cutoff"), ~is_rerun, "run_id"],
        {"later": (F.sum, is_rerun.cast("bigint"))},
    )
    return with_counts.filter(~is_rerun).select(
        *PLATFORM_JOB_KEY,
        "run_id",
        "cutoff",
        _coalesce_zero("later").alias("candidate_count"),
    )


def assign_recoveries(timeline: DataFrame) -> DataFrame:
    """Return one row per failure matched to a re-run: the earliest available for flows, the latest for jobs.

    `_with_match_ranks` is incorrect only after a flow re-run whose ``reach`` is below the number of
    failures already matched, which requires ``updated_at`` to precede ``start_time``. Such a re-run
    cannot match any failure, so it is dropped and ranks are recomputed for that flow only.
    """
    is_eligible = "NOT is_rerun OR turn <= reach"
    resolved = []
    while True:
        ranked = materialize(_with_match_ranks(timeline))
        invalid_reruns = ranked.filter(f"platform = '{FLOW}' AND turn > reach + 1")
        if invalid_reruns.isEmpty():
            break
        resolved.append(filter_by_jobs(ranked, invalid_reruns, "left_anti"))
        timeline = (
            filter_by_jobs(ranked, invalid_reruns)
            .filter(is_eligible)
            .drop("turn", "reach")
        )
    events = union_all([*resolved, ranked])
    keys = [*PLATFORM_JOB_KEY, "turn"]
    reruns = (
        events.filter(is_eligible)
        .filter("is_rerun")
        .withColumnsRenamed(_RERUN_COLUMN_MAP)
    )
    return (
        events.filter("NOT is_rerun")
        .select(*keys, "run_id")
        .join(reruns, keys)
        .select(*get_table_columns("repairs"))
    )


def resolve_repair_conflicts(repairs: DataFrame) -> DataFrame:
    """Drop job repairs that use the same failed run or re-run as a flow repair, since both share one run table."""
    flows = repairs.filter(F.col("platform") == FLOW)
    jobs = repairs.filter(F.col("platform") == JOB)
    for column in ("run_id", "rerun_id"):
        jobs = jobs.join(flows.select(column), column, "left_anti")
    return flows.unionByName(jobs)


def build_repaired_runs(
    runs: DataFrame, repairs: DataFrame, now: datetime | Column
) -> DataFrame:
    """Build replacement rows for repaired failures from their re-runs, keeping the original slot and parameters."""
    updates = {name: F.col(source) for name, source in _RERUN_COLUMN_MAP.items()}
    return (
        runs.join(repairs.select("run_id", *_RERUN_COLUMN_MAP.values()), "run_id")
        .withColumns(updates | {"status": F.lit(SUCCESS), "modified_at": instant(now)})
        .drop(*_RERUN_COLUMN_MAP.values())
    )


def get_overwritten_values(runs: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the original values that repairs overwrite, so the failures can be identified or restored later."""
    return runs.join(repairs.select("run_id", "rerun_id"), "run_id").select(
        *get_table_columns("repaired_failures")
    )


def undo_repairs(runs: DataFrame, overwritten: DataFrame) -> DataFrame:
    """Restore the values from `get_overwritten_values` in the run table, leaving all other columns unchanged."""
    restore_columns = [*_RERUN_COLUMN_MAP, "status", "modified_at"]
    failures = overwritten.select(
        F.col("rerun_id").alias("run_id"), F.struct(*restore_columns).alias("failure")
    )
    values = {
        name: F.nvl2("failure", f"failure.{name}", name) for name in restore_columns
    }
    return runs.join(failures, "run_id", "left").withColumns(values).drop("failure")


def apply_recoveries(
    runs: DataFrame, repairs: DataFrame, now: datetime | Column
) -> DataFrame:
    """Return the run table with repaired failures replaced by their re-runs."""
    return runs.join(repairs, "run_id", "left_anti").unionByName(
        build_repaired_runs(runs, repairs, now)
    )


def _with_match_ranks(timeline: DataFrame) -> DataFrame:
    """Add ``reach`` and ``turn``, which is a failure's rank or, for a re-run, the rank of the next unmatched failure.

    Flow re-runs are scanned with increasing ``reach``, so the match count is the number of earlier re-runs
    minus the running maximum surplus of re-runs over ``reach``. Job re-runs are scanned with decreasing
    ``reach``, so once one is unmatched, all subsequent ones are too.
    """
    is_rerun = F.col("is_rerun")
    is_flow = F.col("platform") == FLOW
    sort_columns = ("start_time", "run_id")
    priority_order = [
        *(F.when(is_flow, F.col(name)) for name in sort_columns),
        *map(F.desc, sort_columns),
    ]
    eligible_count = _coalesce_zero("failures")
    rerun_rank = _coalesce_zero("reruns") + 1
    failure_count_agg = {"failures": (F.sum, F.when(~is_rerun, 1))}
    with_counts = totals_before(
        totals_before(
            timeline,
            PLATFORM_JOB_KEY,
            ["cutoff", is_rerun, "run_id"],
            failure_count_agg,
        ),
        PLATFORM_JOB_KEY,
        priority_order,
        {"reruns": (F.sum, F.when(is_rerun, 1))},
        {"surplus": (F.max, F.when(is_rerun & is_flow, rerun_rank - eligible_count))},
    )
    match_rank = F.when(
        is_rerun, rerun_rank - F.greatest("surplus", F.lit(0))
    ).otherwise(eligible_count + 1)
    return with_counts.withColumns({"reach": eligible_count, "turn": match_rank}).drop(
        "failures", "reruns", "surplus"
    )


def _coalesce_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))
