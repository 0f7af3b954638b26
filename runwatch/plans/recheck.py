"""Recheck job: replace today's failed runs with the manual re-runs that resolved them."""

from __future__ import annotations

import logging
from datetime import datetime

from runwatch.functions.times import format_path_timestamp
from runwatch.operators import recovery, snapshots
from runwatch.operators.registry import filter_by_jobs
from runwatch.plans import timetable
from runwatch.plans.catch_up import replay_missed_ticks
from runwatch.plans.intake import read_new_files
from runwatch.plans.timetable import RECHECK, ScheduledJob
from runwatch.plans.views import Views
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import materialize, scratch_scope
from runwatch.sources.store import StateStore, append, delete, upsert

log = logging.getLogger(__name__)


def run_recheck(store: StateStore, now: datetime) -> dict[str, int]:
    """Replay any missed ticks, then repair the run table and delete resolved failures from the log in one commit.

    Returns the number of repairs per platform.
    """
    repair_counts = dict.fromkeys(PLATFORMS, 0)
    now = timetable.normalize_tick(now)
    jobs = timetable.get_pending_jobs(
        store, (ScheduledJob(RECHECK, platform) for platform in PLATFORMS), now
    )
    if not jobs:
        return repair_counts
    replay_missed_ticks(store, now)
    views = Views(store, [job.platform for job in jobs])
    with scratch_scope(store.spark):
        versions, changes = read_new_files(
            store,
            views.platforms,
            timetable.get_earliest_required_time(store, views.platforms, now),
        )
        failures = materialize(views.open_failures(now))
        timeline = views.timeline_of(
            failures,
            filter_by_jobs(snapshots.get_snapshot_as_of(versions, now), failures),
        )
        repairs = materialize(
            recovery.resolve_repair_conflicts(recovery.assign_recoveries(timeline))
        )
        changes += [
            upsert(
                "runs",
                recovery.build_repaired_runs(views.runs, repairs, now),
                deleted=repairs,
            ),
            append(
                "repaired_failures",
                recovery.get_overwritten_values(views.runs, repairs),
            ),
            delete("failure_log", repairs),
        ]
        store.commit(
            f"{RECHECK}-{format_path_timestamp(now)}",
            changes,
            timetable.build_progress_markers(store, {now: jobs}),
        )
        repair_counts.update(repairs.groupBy("platform").count().collect())
    log.info("Recheck at %s repaired %s", format_path_timestamp(now), repair_counts)
    return repair_counts


def clear_failures(store: StateStore, now: datetime) -> None:
    """Delete resolved failures from the failure log without modifying the run table."""
    with scratch_scope(store.spark):
        repairs = Views(store).repairs(now)
        store.commit(
            f"clear-failures-{format_path_timestamp(now)}",
            [delete("failure_log", repairs)],
        )
