"""Track the committed and pending ticks of each scheduled job in a state store."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from runwatch.functions.times import as_utc, format_path_timestamp
from runwatch.settings import PLATFORMS, Rules
from runwatch.sources.store import StateStore

log = logging.getLogger(__name__)

MONITOR, RECHECK = "monitor", "recheck"


class SkippedTicksError(ValueError):
    """Raised when requested ticks precede a job's first committed tick and can no longer be backfilled."""


class ScheduledJob(NamedTuple):
    kind: str
    platform: str

    def __str__(self) -> str:
        return f"{self.platform}-{self.kind}"

    def span(self, store: StateStore) -> list[datetime]:
        """Return the job's first and last committed ticks, if any. The range between them has no gaps."""
        return [datetime.fromisoformat(tick) for tick in store.progress(str(self), [])]

    def is_due(self, tick: datetime, rules: Rules) -> bool:
        """Check whether the job is due: monitors run every tick, rechecks on the first tick of each recheck interval."""
        return (
            self.kind == MONITOR
            or (60 * tick.hour + tick.minute) % rules.recheck_minutes
            < rules.tick_minutes
        )


SCHEDULED_JOBS = tuple(
    ScheduledJob(kind, platform)
    for kind in (MONITOR, RECHECK)
    for platform in PLATFORMS
)
# The jobs to run at each tick, ordered by tick.
TickSchedule = Mapping[datetime, Sequence[ScheduledJob]]


def normalize_tick(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC and truncate it to whole seconds."""
    return as_utc(timestamp).replace(microsecond=0)


def get_pending_jobs(
    store: StateStore, jobs: Iterable[ScheduledJob], tick: datetime
) -> list[ScheduledJob]:
    """Return the jobs that have not committed this tick or a later one."""
    pending = []
    for job in jobs:
        if any(tick <= committed_tick for committed_tick in job.span(store)):
            log.warning(
                "Skipping %s at %s, which it has already reached",
                job,
                format_path_timestamp(tick),
            )
        else:
            pending.append(job)
    return pending


def get_pending_ticks(
    store: StateStore, start: datetime, end_by_platform: Mapping[str, datetime]
) -> TickSchedule:
    """Return the schedule of pending ticks, aligned to ``start``, up to each platform's end time.

    A job resumes after its last committed tick, even if that is before ``start``; a job that has never run begins at
    ``start``. To tolerate scheduler jitter, a run within half an interval of a tick counts as that tick.
    """
    start, interval, tick_schedule = (
        normalize_tick(start),
        timedelta(minutes=store.rules.tick_minutes),
        defaultdict(list),
    )

    def get_due_ticks(
        job: ScheduledJob, earliest: datetime, latest: datetime
    ) -> list[datetime]:
        offsets = range(
            -((start - earliest) // interval), (latest - start) // interval + 1
        )
        return [
            start + offset * interval
            for offset in offsets
            if job.is_due(start + offset * interval, store.rules)
        ]

    for job in (job for job in SCHEDULED_JOBS if job.platform in end_by_platform):
        committed_range = job.span(store)
        end = normalize_tick(end_by_platform[job.platform])
        if committed_range and (
            skipped_ticks := get_due_ticks(
                job, start, min(end, committed_range[0] - interval / 2)
            )
        ):
            raise SkippedTicksError(
                f"{job} began at {format_path_timestamp(committed_range[0])} and cannot go back to {format_path_timestamp(skipped_ticks[0])}."
            )
        for tick in get_due_ticks(
            job, committed_range[1] + interval / 2 if committed_range else start, end
        ):
            tick_schedule[tick].append(job)
    return dict(sorted(tick_schedule.items()))


def build_progress_markers(
    store: StateStore, tick_schedule: TickSchedule
) -> dict[str, list[str]]:
    """Return each job's first and last tick, to be committed with the results of the schedule."""
    ticks_by_job = {}
    for tick, jobs in tick_schedule.items():
        for job in jobs:
            ticks_by_job.setdefault(job, job.span(store)).append(tick)
    return {
        str(job): [format_path_timestamp(ticks[0]), format_path_timestamp(ticks[-1])]
        for job, ticks in ticks_by_job.items()
    }


def get_earliest_required_time(
    store: StateStore, platforms: Sequence[str], tick: datetime
) -> datetime:
    """Return the earliest time from which this tick, or any lagging job on these platforms, needs run states."""
    committed_ranges = (
        job.span(store) for job in SCHEDULED_JOBS if job.platform in platforms
    )
    return min(
        [
            normalize_tick(tick),
            *(tick_range[1] for tick_range in committed_ranges if tick_range),
        ]
    )
