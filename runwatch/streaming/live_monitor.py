"""Run both monitors and the recheck as a single streaming job on the live feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.operators import snapshots
from runwatch.operators.keyed import union_all
from runwatch.plans import intake, timetable
from runwatch.plans.catch_up import run_tick_schedule
from runwatch.plans.views import StreamingViews
from runwatch.settings import PLATFORMS
from runwatch.sources.store import TableChange, StateStore
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start


def stream_live_monitor(
    store: StateStore, first_tick: datetime, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Run each platform's ticks from ``first_tick`` as soon as its feed reaches them, emitting tickets and alerts.

    Each platform advances on its own feed's event time, so downtime or feed lag never skips a slot or blocks the other
    platform. A row that arrives after its tick has run takes effect from the next tick, as with a polling monitor.
    Each batch reads all available files regardless of ``pace``, because a tick must not run ahead of unread files.
    """
    records = union_all(
        snapshots.select_states_with_source_file(
            StreamingViews(store, [platform]).records()
        )
        for platform in PLATFORMS
    )

    def get_low_watermark() -> datetime:
        return min(
            (job.span(store) or [timetable.normalize_tick(first_tick)])[-1]
            for job in timetable.SCHEDULED_JOBS
        )

    def process_batch(states: DataFrame) -> list[TableChange]:
        store.commit(
            "intake",
            intake.merge_reported_states(store, states, get_low_watermark())[1],
        )
        max_observed_rows = (
            states.groupBy("platform")
            .agg(F.max(F.unix_seconds("observed_at")))
            .collect()
        )
        high_watermarks = {
            platform: datetime.fromtimestamp(epoch_seconds, UTC)
            for platform, epoch_seconds in max_observed_rows
        }
        run_tick_schedule(
            store, timetable.get_pending_ticks(store, first_tick, high_watermarks)
        )
        return []

    return start(
        "live-monitor",
        records,
        store,
        process_batch,
        pace,
        lambda batch: snapshots.filter_visible_states(batch, get_low_watermark()),
    )
