"""Batch computation of monitor polls and recheck repairs over a range of ticks.

A *cycle* is one platform's monitor execution at one tick; cycles are ordered by ``seen_at``, then ``platform``. Runs
and reports carry ``tracked_on``, the platforms that track their job, so this module does not need the registry.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.times import instant
from runwatch.operators import recovery, run_state, schedule, snapshots
from runwatch.operators.keyed import lookup, shuffle_lookup_join, union_all
from runwatch.schemas import JOB_KEY, PLATFORM_JOB_KEY, get_table_columns
from runwatch.settings import Rules
from runwatch.sources.scratch import materialize
from runwatch.sources.tables import empty_table

RUN_COLUMNS = [*get_table_columns("runs"), "tracked_on"]

_CYCLE_KEY = ["seen_at", "platform"]
_SLOT_KEY = [*JOB_KEY, "schedule", "as_of_date"]
_JOB_TICK_KEY = [*PLATFORM_JOB_KEY, "seen_at"]


def expand_by_ticks(df: DataFrame, ticks: Sequence[datetime]) -> DataFrame:
    """Explode each row into one row per ``tick``."""
    return df.withColumn("tick", F.explode(ticks_to_array(ticks)))


def ticks_to_array(ticks: Sequence[datetime]) -> Column:
    return F.array(*map(instant, ticks)).cast("array<timestamp>")


def assign_runs_to_slots(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``schedule`` of the first matching slot that is still unlogged, per run and cycle.

    A slot is logged by its first match with a run that is not stored yet. Each slot therefore proposes its earliest
    match (``bid``), which eliminates all later matches of that run (``beaten``), and slots whose proposal was
    eliminated retry. This takes one iteration unless slots conflict, and O(cycles) iterations in the worst case.
    """
    unlogged = matches.join(runs, _SLOT_KEY, "left_anti").select(
        "run_id", *_SLOT_KEY, *_CYCLE_KEY, "position"
    )
    cycle = F.struct(*_CYCLE_KEY)
    rank = F.struct(*_CYCLE_KEY, "position", "schedule")
    is_proposed = cycle == F.min(cycle).over(Window.partitionBy(*_SLOT_KEY))
    is_eliminated = F.coalesce(
        rank > F.min(F.when(F.col("bid"), rank)).over(Window.partitionBy("run_id")),
        F.lit(False),
    )
    candidates = unlogged.join(runs, "run_id", "left_anti")
    while True:
        candidates = materialize(
            candidates.withColumn("bid", is_proposed).withColumn(
                "beaten", is_eliminated
            )
        )
        if candidates.filter("bid AND beaten").isEmpty():
            break
        candidates = candidates.filter("NOT beaten")
    logged = candidates.filter("bid").select(*_SLOT_KEY, cycle.alias("logged"))
    pending = unlogged.join(logged, _SLOT_KEY, "left").filter(
        F.isnull("logged") | (cycle <= F.col("logged"))
    )
    return pending.groupBy("run_id", *_CYCLE_KEY).agg(
        F.min(rank)["schedule"].alias("schedule")
    )


def build_poll_history(
    runs: DataFrame,
    reports: DataFrame,
    slot_assignments: DataFrame,
    first_tick: datetime,
    rules: Rules,
) -> DataFrame:
    """Build the run table's version history from ``first_tick`` on, ignoring repairs.

    ``reports`` holds each run's report per cycle. The result contains each stored row once, plus the row produced by
    each poll, with the poll's ``platform`` and ``slot`` and the ``earlier_status``. A run has at most one row per
    cycle. Use `snapshots.get_snapshot_as_of` to select the rows for one tick.
    """
    updates = run_state.to_run_updates(
        reports.join(slot_assignments, ["run_id", *_CYCLE_KEY], "left")
    )
    stored = runs.withColumns(
        {"seen_at": instant(first_tick - timedelta(seconds=1)), "certain": F.lit(True)}
    )
    candidates = union_all(
        [stored, updates.withColumn("certain", F.col("schedule").isNotNull())]
    )

    run_window = Window.partitionBy("run_id").orderBy(*_CYCLE_KEY)
    inserted_row = F.first(
        F.when(F.col("certain"), F.struct(*RUN_COLUMNS)), ignorenulls=True
    ).over(run_window)
    extra_columns = (
        "stored.tracked_on",
        "certain",
        "schedule AS slot",
        "stored.instance = instance AS listed",
    )
    states = run_state.merge_run_updates(
        candidates.withColumn("stored", inserted_row).dropna(subset="stored"),
        *_CYCLE_KEY,
        *extra_columns,
    )
    state = F.struct(
        *_CYCLE_KEY,
        *states.drop("run_id", "listed", *_CYCLE_KEY).columns,
        (
            F.col("listed")
            & schedule.is_current(F.col("seen_at"), rules.worklist_carry_from)
        ).alias("listed"),
        F.filter("tracked_on", schedule.is_open_on).alias("open_on"),
    )

    def append_if_polled(acc: Column, candidate: Column) -> Column:
        is_open = F.array_contains(
            F.try_element_at(acc, F.lit(-1))["open_on"], candidate["platform"]
        )
        return F.when(
            candidate["certain"] | (candidate["listed"] & is_open),
            F.concat(acc, F.array(candidate)),
        ).otherwise(acc)

    states_by_run = states.groupBy("run_id").agg(
        F.sort_array(F.collect_list(state)).alias("offers")
    )
    polled = states_by_run.select(
        "run_id",
        F.inline(F.aggregate("offers", F.slice("offers", 1, 0), append_if_polled)),
    )
    return polled.select(
        *RUN_COLUMNS,
        "platform",
        "slot",
        F.lag("status").over(run_window).alias("earlier_status"),
        F.col("seen_at").alias("visible_from"),
        F.lead("seen_at").over(run_window).alias("visible_until"),
    )


def assign_repair_groups(candidates: DataFrame, states: DataFrame) -> DataFrame:
    """Add a ``lane`` column that splits the candidates into independent repair groups.

    ``states`` must contain every state the runs can have. Each job gets its own group, except that all jobs sharing
    a run id with another job or platform go into one common group.
    """
    tracked = states.select(
        "run_id", F.explode("tracked_on").alias("platform"), *JOB_KEY
    )
    run_job_pairs = tracked.unionByName(candidates.select(*tracked.columns))
    job_key = F.struct(*PLATFORM_JOB_KEY)
    shared_runs = (
        run_job_pairs.groupBy("run_id")
        .agg((F.min(job_key) < F.max(job_key)).alias("shared"))
        .filter("shared")
    )
    linked_jobs = (
        run_job_pairs.join(shared_runs.hint("merge"), "run_id")
        .select(*PLATFORM_JOB_KEY, "shared")
        .distinct()
    )
    group_id = F.when(F.col("shared"), 0).otherwise(F.xxhash64(job_key))
    return (
        lookup(candidates, linked_jobs, PLATFORM_JOB_KEY, "left")
        .withColumn("lane", group_id)
        .drop("shared")
    )


def compute_repairs_for_ticks(
    history: DataFrame, candidates: DataFrame, ticks: Sequence[datetime]
) -> DataFrame:
    """Compute the repairs made by the rechecks at ``ticks``, each with its ``repaired_at`` timestamp.

    ``history`` comes from `build_poll_history`. Each iteration advances every repair group (``lane``) to its next
    recheck with something to repair and drops groups that have none, so the iteration count is the maximum number of
    such rechecks in any group.
    """
    states = snapshots.get_snapshot_as_of(
        expand_by_ticks(history, ticks), F.col("tick")
    )
    failures = recovery.get_todays_failures(states, F.col("seen_at")).withColumn(
        "platform", F.explode("tracked_on")
    )
    insert_times = history.groupBy("run_id").agg(
        F.min("visible_from").alias("stored_from")
    )
    pending = candidates.join(insert_times, "run_id", "left")
    repair_batches = [
        empty_table(history.sparkSession, "repairs").withColumn(
            "repaired_at", F.lit(None).cast("timestamp")
        )
    ]
    while True:
        earliest_cutoffs = failures.groupBy(*_JOB_TICK_KEY).agg(
            F.min("cutoff").alias("earliest")
        )
        pending = materialize(
            shuffle_lookup_join(pending, earliest_cutoffs, _JOB_TICK_KEY)
        )
        eligible = pending.filter(
            "cutoff >= earliest AND (stored_from IS NULL OR stored_from > seen_at)"
        )
        if eligible.isEmpty():
            return union_all(repair_batches)
        next_rechecks = eligible.groupBy("lane").agg(
            F.min("seen_at").alias("repaired_at")
        )
        reruns = materialize(
            lookup(eligible, next_rechecks, ["lane"]).filter("seen_at = repaired_at")
        )
        due_failures = lookup(
            failures,
            reruns.select(*_JOB_TICK_KEY).distinct(),
            _JOB_TICK_KEY,
            "left_semi",
        )
        repairs = recovery.resolve_repair_conflicts(
            recovery.assign_recoveries(recovery.recovery_timeline(due_failures, reruns))
        )
        repair_times = reruns.selectExpr(
            "platform", "run_id AS rerun_id", "repaired_at"
        )
        repair_batches.append(
            repairs := materialize(repairs.join(repair_times, ["platform", "rerun_id"]))
        )

        # A re-run used in a repair replaces the failed run in the run table, so the failed run may later qualify as a re-run.
        failures = failures.join(repairs, "run_id", "left_anti")
        remaining = (
            lookup(pending, next_rechecks, ["lane"])
            .filter("seen_at > repaired_at")
            .drop("earliest", "repaired_at")
        )
        affected_runs = repairs.selectExpr(
            "stack(2, rerun_id, true, run_id, false) AS (run_id, used)"
        )
        unused = remaining.join(affected_runs, "run_id", "left").filter(
            "used IS NOT TRUE"
        )
        pending = unused.withColumn(
            "stored_from", F.when(F.isnull("used"), F.col("stored_from"))
        ).drop("used")


def find_stale_polls(history: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return polls invalidated by an earlier repair of their run. The history is valid until the first such poll."""
    affected_runs = repairs.select(
        F.explode(F.array("run_id", "rerun_id")).alias("run_id"), "repaired_at"
    )
    return history.join(affected_runs, "run_id").filter("visible_from > repaired_at")
