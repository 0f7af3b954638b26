"""Intermediate DataFrames shared across jobs, derived from one set of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE
from runwatch.operators import matching, recovery, reports, schedule, snapshots
from runwatch.operators.keyed import union_all
from runwatch.operators.registry import unify_registries, with_run_url
from runwatch.settings import PLATFORMS
from runwatch.sources.feeds import READERS, split_rejects
from runwatch.sources.scratch import materialize
from runwatch.sources.tables import Tables


class Views:
    """Derived DataFrames over the tables of the given platforms. Other platforms' tables are not read."""

    def __init__(self, tables: Tables, platforms: Sequence[str] = PLATFORMS):
        self.tables = tables
        self.platforms = tuple(platforms)
        self.rules = tables.rules

    @cached_property
    def registry(self) -> DataFrame:
        return unify_registries(
            {
                platform: self.tables.read(f"{platform}_registry")
                for platform in self.platforms
            }
        )

    @cached_property
    def slots(self) -> DataFrame:
        return schedule.explode_schedule_slots(self.registry)

    @cached_property
    def runs(self) -> DataFrame:
        return self.tables.read("runs")

    @cached_property
    def history(self) -> DataFrame:
        return self.tables.read("run_history")

    @cached_property
    def recorded(self) -> DataFrame:
        """The union of live and archived runs."""
        return union_all([self.runs, self.history])

    def records(self) -> DataFrame:
        """Parse the feeds into typed records."""
        return union_all(
            READERS[platform](self._feed(platform), self.rules)
            for platform in self.platforms
        )

    def observations(self) -> DataFrame:
        """Return the valid feed records, including duplicates."""
        return split_rejects(self.records())[0]

    def failed_observations(self) -> DataFrame:
        return self.observations().filter(F.col("status") == FAILURE)

    def snapshot(
        self, now: datetime, columns: Sequence[str] = snapshots.STATE_COLUMNS
    ) -> DataFrame:
        return snapshots.build_feed_snapshot(self.observations(), now, columns)

    def worklist(self, now: datetime) -> DataFrame:
        return schedule.worklist(self.registry, self.runs, now, self.rules)

    def active_runs(self, now: datetime) -> DataFrame:
        return schedule.active_runs(self.registry, self.runs, now, self.rules)

    def due_slots(self, now: datetime) -> DataFrame:
        return schedule.due_slots(self.slots, now, self.rules)

    def waiting_slots(self, now: datetime) -> DataFrame:
        """Return the deduplicated due slots that have no logged run yet."""
        return schedule.unlogged_slots(
            schedule.deduplicate_slots(self.due_slots(now)), self.runs
        )

    def slot_matches(self, now: datetime) -> DataFrame:
        return matching.match_slots(
            self.waiting_slots(now), self.snapshot(now), self.platforms, self.rules
        )

    def open_failures(self, now: datetime) -> DataFrame:
        return recovery.open_failures(self.runs, self.registry, now)

    def recovery_timeline(self, now: datetime) -> DataFrame:
        """Return today's failures with the reruns reported in the feeds as of ``now``."""
        return self.timeline_of(
            materialize(self.open_failures(now)), self.snapshot(now)
        )

    def timeline_of(self, failures: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Materialize a timeline of failures and their eligible reruns, including rerun URLs."""
        candidates = recovery.filter_eligible_candidates(
            recovery.find_rerun_candidates(snapshot, self.runs, self.rules), failures
        )
        return materialize(
            recovery.recovery_timeline(
                failures, with_run_url(candidates, self.registry, self.rules)
            )
        )

    def repairs(self, now: datetime) -> DataFrame:
        """Return the failures matched to a rerun, handling each platform independently."""
        return recovery.assign_recoveries(self.recovery_timeline(now))

    def timed_runs(self, now: datetime) -> DataFrame:
        return reports.timed_runs(self.runs, self.history, now, self.rules)

    def job_report(self, now: datetime) -> DataFrame:
        return reports.job_report(self.registry, self.runs, now, self.rules)

    def run_report(self, now: datetime) -> DataFrame:
        return reports.run_report(self.timed_runs(now), self.registry, self.rules)

    def failure_report(self, now: datetime) -> DataFrame:
        return reports.failure_report(
            self.tables.read("failure_log"), self.history, now, self.rules
        )

    def _feed(self, platform: str) -> DataFrame:
        return self.tables.read(f"{platform}_feed")


class StreamingViews(Views):
    """Views that read the feeds as file streams; ``options`` are passed to Spark's file source."""

    def __init__(
        self,
        tables: Tables,
        platforms: Sequence[str] = PLATFORMS,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(tables, platforms)
        self.options = options

    def _feed(self, platform: str) -> DataFrame:
        return self.tables.stream(f"{platform}_feed", self.options)
