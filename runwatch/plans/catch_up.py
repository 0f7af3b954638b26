"""Backfill missed monitor and recheck ticks, producing the same result as running them on schedule."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from runwatch.functions.times import format_path_timestamp
from runwatch.plans import timetable
from runwatch.plans.intake import read_new_files
from runwatch.plans.replay import Replay
from runwatch.plans.timetable import TickSchedule
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import scratch_scope
from runwatch.sources.store import StateStore

log = logging.getLogger(__name__)

TICKS_PER_COMMIT = 72


def catch_up(
    store: StateStore,
    first_tick: datetime,
    last_tick: datetime,
    ticks_per_commit: int = TICKS_PER_COMMIT,
) -> None:
    """Run every tick from ``first_tick`` to ``last_tick``. If interrupted, the same call resumes from the last commit.

    Raises `timetable.SkippedTicksError`, before making any changes, if a job first ran after some of these ticks.
    """
    tick_schedule = timetable.get_pending_ticks(
        store, first_tick, dict.fromkeys(PLATFORMS, last_tick)
    )
    if not tick_schedule:
        return
    log.info(
        "Replaying %d ticks from %s on",
        len(tick_schedule),
        format_path_timestamp(min(tick_schedule)),
    )
    platforms = sorted(
        {job.platform for jobs in tick_schedule.values() for job in jobs}
    )
    with scratch_scope(store.spark):
        _, changes = read_new_files(
            store,
            platforms,
            timetable.get_earliest_required_time(store, platforms, min(tick_schedule)),
        )
        store.commit("intake", changes)
    run_tick_schedule(store, tick_schedule, ticks_per_commit)


def replay_missed_ticks(store: StateStore, now: datetime) -> None:
    """Run the ticks before ``now`` that any job missed since its last commit."""
    catch_up(store, now, now - timedelta(seconds=1))


def run_tick_schedule(
    store: StateStore,
    tick_schedule: TickSchedule,
    ticks_per_commit: int = TICKS_PER_COMMIT,
) -> None:
    """Replay ticks against the ``reported_runs`` table, committing after each batch."""
    ticks = list(tick_schedule)
    for start in range(0, len(ticks), ticks_per_commit):
        batch = {
            tick: tick_schedule[tick]
            for tick in ticks[start : start + ticks_per_commit]
        }
        with scratch_scope(store.spark):
            changes = Replay(store, batch).run()
            store.commit(
                f"ticks-to-{format_path_timestamp(max(batch))}",
                changes,
                timetable.build_progress_markers(store, batch),
            )
