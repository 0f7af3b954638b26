"""Replay multiple ticks of both monitors and the recheck as a single batch job.

Ticks are processed together rather than sequentially:

1. Match slots and list rerun candidates for all ticks, in one pass each.
2. Filter out the stored runs that no tick can affect.
3. Compute the polls for all ticks assuming no repairs, then compute the repairs. The result is valid until a slot
   matches a run that a repair added or removed, and is recomputed from that tick onward.
4. Derive logs, incidents and messages for all ticks at once.

Slots, states and run ids use far more memory than their file sizes suggest, so joins where Spark would otherwise
broadcast them in full use a sort-merge join hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE, ACTIVE_STATUSES, status_in
from runwatch.functions.times import instant
from runwatch.operators import (
    matching,
    recovery,
    run_state,
    schedule,
    snapshots,
    stretches,
)
from runwatch.operators.keyed import first_per_key, lookup, union_all
from runwatch.operators.registry import tracked_jobs, with_run_url
from runwatch.operators.stretches import ticks_to_array, expand_by_ticks
from runwatch.plans import intake, notify
from runwatch.plans.timetable import MONITOR, RECHECK, TickSchedule, ScheduledJob
from runwatch.plans.views import Views
from runwatch.schemas import JOB_KEY, get_table_columns
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, upsert

_POLL_EXPRESSIONS = (
    "visible_from AS seen_at",
    "coalesce(slot, '') AS schedule",
    "struct(earlier_status AS status) AS stored",
)


class Replay:
    """Replays a range of ticks and tracks the state of the runs they can affect."""

    def __init__(self, store: StateStore, tick_schedule: TickSchedule):
        self.store = store
        self.agenda = tick_schedule
        self.ticks = list(tick_schedule)
        self.rules = store.rules
        self.views = Views(
            store,
            sorted({job.platform for jobs in tick_schedule.values() for job in jobs}),
        )
        versions = self._versions_in_sight()
        self.matches = materialize(self._match_all_ticks(versions))
        self.initial = materialize(self._with_tracking(self._touchable_runs()))
        self.reports = materialize(self._with_tracking(self._pollable(versions)))
        candidates = materialize(self._list_all_rechecks(versions))
        self.candidates = materialize(
            stretches.assign_repair_groups(
                candidates, union_all([self.initial, self.reports])
            )
        )
        self.runs = self.initial
        self.failed_polls = []
        self.repairs = []

    def run(self) -> list[TableChange]:
        """Run all ticks. Capping each batch at twice the previous batch's progress keeps recomputation linear."""
        remaining_ticks = self.ticks
        batch_size = len(self.ticks)
        while remaining_ticks:
            num_processed = self._advance(remaining_ticks[:batch_size])
            remaining_ticks = remaining_ticks[num_processed:]
            batch_size = 2 * num_processed
        return self._changes()

    def _ticks_of(self, kind: str, *platforms: str) -> list[datetime]:
        target_jobs = {
            ScheduledJob(kind, platform)
            for platform in platforms or self.views.platforms
        }
        return [
            tick for tick, jobs in self.agenda.items() if target_jobs.intersection(jobs)
        ]

    def _in_turn(self, kind: str) -> Column:
        """Return a predicate for rows whose ``platform`` has a job of this kind scheduled at ``seen_at``."""
        platforms = list(self.views.platforms)
        platform_ticks = F.array(
            *(ticks_to_array(self._ticks_of(kind, platform)) for platform in platforms)
        )
        return F.array_contains(
            F.map_from_arrays(F.lit(platforms), platform_ticks)[F.col("platform")],
            F.col("seen_at"),
        )

    def _versions_in_sight(self) -> DataFrame:
        """Return the reported run states that are visible at one or more ticks."""
        reported = self.store.read("reported_runs").filter(
            F.col("platform").isin(*self.views.platforms)
        )
        return reported.filter(
            F.exists(ticks_to_array(self.ticks), snapshots.is_visible_at)
        )

    def _match_all_ticks(self, versions: DataFrame) -> DataFrame:
        """Match slots to runs at each tick. Slots logged before the replay are treated as logged throughout."""
        due_slots = schedule.due_slots(
            expand_by_ticks(self.views.slots, self.ticks), F.col("tick"), self.rules
        )
        unlogged_slots = materialize(
            schedule.unlogged_slots(
                schedule.deduplicate_slots(due_slots), self.views.runs
            )
        )
        ticks_by_job = unlogged_slots.groupBy(*JOB_KEY).agg(
            F.collect_set("seen_at").alias("ticks")
        )
        versions_by_tick = lookup(versions, ticks_by_job, JOB_KEY).withColumn(
            "tick", F.explode("ticks")
        )
        matches = matching.match_slots(
            unlogged_slots,
            snapshots.get_snapshot_as_of(versions_by_tick, F.col("tick")),
            rules=self.rules,
        )
        return matches.filter(self._in_turn(MONITOR)).withColumn(
            "as_of_date", F.to_date("seen_at")
        )

    def _touchable_runs(self) -> DataFrame:
        matched_ids = self.matches.select(
            "run_id", F.lit(True).alias("matched")
        ).distinct()
        as_of_date = F.col("as_of_date")
        first_day = self.ticks[0].date()
        maybe_active = status_in(*ACTIVE_STATUSES) & (
            as_of_date >= first_day - timedelta(days=1)
        )
        maybe_repaired = status_in(FAILURE) & (as_of_date >= first_day)
        runs = self.views.runs.join(matched_ids, "run_id", "left")
        return runs.filter(F.col("matched") | maybe_active | maybe_repaired).drop(
            "matched"
        )

    def _pollable(self, versions: DataFrame) -> DataFrame:
        pollable_ids = union_all(
            [self.matches, self.initial.filter(status_in(*ACTIVE_STATUSES))]
        ).select("run_id")
        states = materialize(
            versions.join(pollable_ids.distinct(), "run_id", "left_semi")
        )
        enriched = intake.with_details(self.store, self.views.platforms, states)
        return with_run_url(enriched, self.views.registry, self.rules)

    def _with_tracking(self, df: DataFrame) -> DataFrame:
        grouped_jobs = tracked_jobs(self.views.registry).groupBy(*JOB_KEY)
        return lookup(
            df,
            grouped_jobs.agg(F.collect_set("platform").alias("tracked_on")),
            JOB_KEY,
            "left",
        )

    def _list_all_rechecks(self, versions: DataFrame) -> DataFrame:
        """Return rerun candidates per recheck tick, excluding any that predate their job's earliest failing run."""
        states = union_all([self.initial, self.reports])
        run_summaries = states.groupBy("run_id").agg(
            F.min(F.least("start_time", "end_time")).alias("since"),
            F.bool_or(status_in(FAILURE)).alias("fails"),
        )
        failures_by_job = states.join(
            run_summaries.filter("fails").hint("merge"), "run_id"
        ).groupBy(*JOB_KEY)
        eligible_versions = lookup(
            versions, failures_by_job.agg(F.min("since").alias("since")), JOB_KEY
        ).filter("start_time >= since")
        versions_by_tick = expand_by_ticks(eligible_versions, self._ticks_of(RECHECK))
        unaffected_runs = self.views.runs.join(
            self.initial, "run_id", "left_anti"
        ).hint("merge")
        candidates = recovery.find_rerun_candidates(
            snapshots.get_snapshot_as_of(versions_by_tick, F.col("tick")),
            unaffected_runs,
            self.rules,
        )
        return with_run_url(
            candidates.filter(self._in_turn(RECHECK)), self.views.registry, self.rules
        )

    def _advance(self, ticks: Sequence[datetime]) -> int:
        """Process ticks until a repair invalidates the poll history. Return the number processed (at least one)."""
        in_range = F.col("seen_at").between(instant(ticks[0]), instant(ticks[-1]))
        assignments = stretches.assign_runs_to_slots(
            self.matches.filter(in_range), self.runs
        )
        reports = snapshots.get_snapshot_as_of(
            expand_by_ticks(self.reports, ticks), F.col("tick")
        ).filter(self._in_turn(MONITOR))
        history = materialize(
            stretches.build_poll_history(
                self.runs, reports, assignments, ticks[0], self.rules
            )
        )
        recheck_ticks = [tick for tick in self._ticks_of(RECHECK) if tick in ticks]
        repairs = stretches.compute_repairs_for_ticks(
            history, self.candidates.filter(in_range), recheck_ticks
        )

        (first_stale_ts,) = (
            stretches.find_stale_polls(history, repairs)
            .agg(F.min(F.unix_seconds("visible_from")))
            .first()
        )
        valid_ticks = [
            tick
            for tick in ticks
            if first_stale_ts is None or tick.timestamp() < first_stale_ts
        ]
        last_tick = instant(valid_ticks[-1])
        polls = history.filter(
            F.col("platform").isNotNull() & (F.col("visible_from") <= last_tick)
        )
        self.failed_polls.append(
            polls.filter(F.col("status") == FAILURE).selectExpr(
                "run_id", "platform", *_POLL_EXPRESSIONS
            )
        )

        runs = snapshots.get_snapshot_as_of(history, last_tick).select(
            *stretches.RUN_COLUMNS
        )
        repairs = repairs.filter(F.col("repaired_at") <= last_tick)
        repair_times = repairs.select("run_id", "repaired_at")
        self.repairs.append(
            recovery.get_overwritten_values(runs, repairs).join(repair_times, "run_id")
        )
        repaired = recovery.apply_recoveries(
            runs.join(repair_times, "run_id", "left"), repairs, F.col("repaired_at")
        )
        self.runs = materialize(repaired.drop("repaired_at"))
        return len(valid_ticks)

    def _changes(self) -> list[TableChange]:
        """Return the net table changes across all ticks.

        A repair removes a run from the failure log, so a run is logged at its first failed poll after its
        latest repair. A run that was never logged or repaired is logged at its first failed poll overall.
        """
        reported = union_all(self.failed_polls).join(
            self.reports, ["platform", "run_id"]
        )
        failures = materialize(
            snapshots.get_snapshot_as_of(reported, F.col("seen_at")).hint("rebalance")
        )
        overwritten = materialize(union_all(self.repairs))
        latest_repairs = overwritten.groupBy("run_id").agg(
            F.max("repaired_at").alias("repaired_at")
        )
        unresolved = failures.join(latest_repairs, "run_id", "left").filter(
            "repaired_at IS NULL OR seen_at > repaired_at"
        )
        first_failures = first_per_key(unresolved, ["run_id"], ["seen_at", "platform"])
        still_logged = (
            self.store.read("failure_log")
            .select("run_id")
            .distinct()
            .join(latest_repairs, "run_id", "left_anti")
        )
        before, after = (
            df.select(*get_table_columns("runs")) for df in (self.initial, self.runs)
        )
        log_changes, messages = notify.build_failure_notifications(
            self.views, failures, self.ticks[0]
        )
        return [
            upsert(
                "runs",
                after.subtract(before),
                deleted=before.join(after, "run_id", "left_anti"),
            ),
            upsert(
                "failure_log",
                run_state.get_unlogged_failures(
                    first_failures, still_logged, self.rules
                ),
                deleted=latest_repairs,
            ),
            append("repaired_failures", overwritten),
            notify.enqueue_messages(self.store, messages),
            *log_changes,
        ]
