"""Flow and job monitors, each running one cycle per scheduler tick.

A cycle reads the feed files that have landed since the last one, looks up the due slots and open runs, and commits
the changed runs together with the failure log, the notification logs and the outbox.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE
from runwatch.functions.times import format_path_timestamp
from runwatch.operators import matching, run_state, snapshots
from runwatch.operators.registry import filter_by_jobs, with_run_url
from runwatch.plans import intake, notify, timetable
from runwatch.plans.catch_up import replay_missed_ticks
from runwatch.plans.recheck import run_recheck
from runwatch.plans.timetable import MONITOR, ScheduledJob
from runwatch.plans.views import Views
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import materialize, scratch_scope
from runwatch.sources.store import TableChange, StateStore, append, upsert


def run_tick(store: StateStore, now: datetime) -> None:
    """Run the flow monitor, the job monitor and, when due, the recheck. This is the scheduler's entry point."""
    for platform in PLATFORMS:
        run_cycle(store, platform, now)
    if all(
        job.is_due(timetable.normalize_tick(now), store.rules)
        for job in timetable.SCHEDULED_JOBS
    ):
        run_recheck(store, now)


def run_cycle(store: StateStore, platform: str, now: datetime) -> None:
    """Replay any missed ticks, then run one platform's monitor at ``now``. Already committed ticks are skipped."""
    job = ScheduledJob(MONITOR, platform)
    now = timetable.normalize_tick(now)
    if not timetable.get_pending_jobs(store, [job], now):
        return
    replay_missed_ticks(store, now)
    views = Views(store, [platform])
    with scratch_scope(store.spark):
        polled_runs, changes = _poll_runs(store, views, now)
        failures = polled_runs.filter(F.col("status") == FAILURE)
        log_changes, messages = notify.build_failure_notifications(views, failures, now)
        changes += [
            upsert("runs", run_state.merge_run_updates(polled_runs)),
            append(
                "failure_log",
                run_state.get_unlogged_failures(
                    failures, store.read("failure_log"), store.rules
                ),
            ),
            notify.enqueue_messages(store, messages),
            *log_changes,
        ]
        store.commit(
            f"{job}-{format_path_timestamp(now)}",
            changes,
            timetable.build_progress_markers(store, {now: [job]}),
        )


def write_outbox(store: StateStore, now: datetime) -> None:
    """Write the messages both monitors would send at ``now`` to a separate directory, without updating the run table."""
    views = Views(store)
    now = timetable.normalize_tick(now)
    with scratch_scope(store.spark):
        polled_runs, changes = _poll_runs(store, views, now)
        _, messages = notify.build_failure_notifications(
            views, polled_runs.filter(F.col("status") == FAILURE), now
        )
        store.commit(
            f"cycle-{format_path_timestamp(now)}",
            [*changes, notify.enqueue_messages(store, messages)],
        )


def _poll_runs(
    store: StateStore, views: Views, now: datetime
) -> tuple[DataFrame, list[TableChange]]:
    """Return the polled runs joined to their stored rows, and the changes from ingesting new feed files."""
    since = timetable.get_earliest_required_time(store, views.platforms, now)
    versions, changes = intake.read_new_files(store, views.platforms, since)
    snapshot = snapshots.get_snapshot_as_of(versions, now)
    waiting_slots = views.waiting_slots(now)
    matches = matching.match_slots(
        waiting_slots,
        filter_by_jobs(snapshot, views.due_slots(now)),
        views.platforms,
        views.rules,
    )
    polled_runs = materialize(
        matching.get_polled_runs(matches, views.active_runs(now), snapshot)
    )
    runs_with_url = with_run_url(
        intake.with_details(store, views.platforms, polled_runs),
        views.registry,
        views.rules,
    )
    return (
        materialize(
            run_state.join_stored_runs(
                run_state.to_run_updates(runs_with_url), views.runs
            )
        ),
        changes,
    )
