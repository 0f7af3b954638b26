"""Streaming jobs for overdue runs, hourly status counts, missed slots and failure bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.operators import adherence, live_signals
from runwatch.operators.adherence import SLOT_KEY
from runwatch.operators.keyed import lookup, union_all
from runwatch.operators.live_signals import HOUR_KEY, INSTANCE_KEY
from runwatch.plans.views import StreamingViews, Views
from runwatch.schemas import RECORD_KEY
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, replace, upsert
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start


def stream_long_running(
    store: StateStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``overdue_runs``: runs observed as still active past their time limit.

    Each batch uses the estimates in effect when it is processed.
    """
    observations = live_signals.active_run_observations(
        StreamingViews(store, options=pace.source_options).observations()
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        overdue = materialize(
            live_signals.overdue_runs(batch, Views(store).registry, store.rules)
        )
        stored_overdue = store.read("overdue_runs").join(overdue, "run_id", "left_semi")
        return [
            upsert(
                "overdue_runs",
                live_signals.merge_overdue_runs(union_all([stored_overdue, overdue])),
            )
        ]

    return start("long-running", observations, store, process_batch, pace)


def stream_hourly_status(
    store: StateStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``hourly_status``: observation and run counts per instance, hour and status.

    The query is stateless. Observations are partitioned by date, and each batch recomputes only the affected hours.
    """
    observations = live_signals.status_observations(
        StreamingViews(store, options=pace.source_options).observations()
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        days = [
            day for (day,) in batch.select(F.to_date("hour_start")).distinct().collect()
        ]
        hours = batch.select(*HOUR_KEY).distinct()
        stored_df = lookup(
            store.read("status_sightings", days),
            hours,
            HOUR_KEY,
            "left_semi",
            spread_by=["poll_id"],
        )
        new_df = batch.join(stored_df, RECORD_KEY, "left_anti")
        counts = live_signals.hourly_status(union_all([stored_df, new_df]))
        return [append("status_sightings", new_df), upsert("hourly_status", counts)]

    return start(
        "hourly-status",
        observations,
        store,
        process_batch,
        pace,
        lambda batch: batch.distinct(),
    )


def stream_missed_slots(
    store: StateStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``missed_slots``: slots whose window closed, in event time, without a run starting.

    A slot is evaluated once, in the batch that advances event time past its window. After that only a
    late observation can change it, by retracting the miss.
    """
    ranges = adherence.start_ranges(
        StreamingViews(store, options=pace.source_options).observations(), store.rules
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        stored_days = store.read("observed_days")
        days = adherence.observed_days(union_all([stored_days, batch]))
        closed = materialize(
            adherence.newly_closed_slots(
                Views(store).registry, days, stored_days, store.rules
            )
        )
        new_ranges = batch.dropna(subset="period")
        stored_ranges = store.read("start_ranges").filter(
            F.col("last_start") >= closed.select(F.min("due_at")).scalar()
        )
        fulfilled = adherence.fulfilled_slots(
            closed, union_all([stored_ranges, new_ranges]), store.rules
        )
        retracted = adherence.fulfilled_slots(
            store.read("missed_slots"), new_ranges, store.rules
        )
        return [
            replace("observed_days", days),
            upsert("start_ranges", new_ranges),
            upsert(
                "missed_slots",
                closed.join(fulfilled, SLOT_KEY, "left_anti"),
                deleted=retracted,
            ),
        ]

    return start("missed-slots", ranges, store, process_batch, pace)


def stream_failure_bursts(
    store: StateStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``failure_bursts``: several flows or jobs of one instance failing within a short interval.

    Spark's session windows emit a session only once a watermark has closed it. An outage must be visible
    while it is ongoing, so each batch instead recomputes the bursts that its failures extend or merge.
    """
    observations = StreamingViews(
        store, options=pace.source_options
    ).failed_observations()

    def process_batch(raw_batch: DataFrame) -> list[TableChange]:
        batch = raw_batch.distinct()
        new_periods = live_signals.aggregate_failure_periods(
            batch, store.rules
        ).withColumn("touched", F.lit(True))
        stored_periods = store.read("failure_periods").join(
            batch.select(*INSTANCE_KEY).distinct(), INSTANCE_KEY, "left_semi"
        )
        periods = (
            union_all([stored_periods, new_periods])
            .groupBy(*INSTANCE_KEY, "period")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.bool_or("touched").alias("touched"),
            )
        )
        labeled = live_signals.label_bursts(periods, store.rules)
        stale = materialize(
            labeled.join(
                labeled.filter("touched"), [*INSTANCE_KEY, "burst"], "left_semi"
            )
        )
        min_first_seen = stale.select(F.min("first_seen")).scalar()
        failures = (
            store.read("failure_sightings")
            .filter(F.col("observed_at") >= min_first_seen)
            .unionByName(batch)
        )
        return [
            append("failure_sightings", batch),
            upsert("failure_periods", stale.filter("touched")),
            upsert(
                "failure_bursts",
                live_signals.failure_bursts(failures, stale, store.rules),
                deleted=stale,
            ),
        ]

    return start(
        "failure-bursts",
        live_signals.select_failure_events(observations),
        store,
        process_batch,
        pace,
    )
