"""Ingest landed feeds: build typed observations, quarantine invalid records and bulk merge into the run table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from runwatch.operators import run_state
from runwatch.operators.keyed import anti_join
from runwatch.operators.registry import with_run_url
from runwatch.operators.snapshots import mask_runs, filter_observed_as_of
from runwatch.plans.views import Views
from runwatch.schemas import RECORD_KEY, get_table_columns
from runwatch.settings import PLATFORMS
from runwatch.sources.feeds import split_rejects
from runwatch.sources.scratch import materialize, scratch_scope
from runwatch.sources.store import TableChange, StateStore, append, replace


def quarantine_records(store: StateStore, rejects: DataFrame) -> TableChange:
    """Return a change that appends the rejects not already in quarantine. ``rejects`` must be deduplicated."""
    return append(
        "quarantine", anti_join(rejects, store.read("quarantine"), RECORD_KEY)
    )


def ingest_feed(store: StateStore, platform: str) -> None:
    """Rebuild a platform's typed observations table and quarantine its invalid feed records."""
    table = f"{platform}_observations"
    required_columns = dict.fromkeys(
        [*get_table_columns(table), *get_table_columns("quarantine")]
    )
    with scratch_scope(store.spark):
        records = materialize(
            Views(store, [platform]).records().select(*required_columns).distinct()
        )
        observations, rejects = split_rejects(records)
        typed_observations = observations.select(*get_table_columns(table))
        store.commit(
            f"ingest-{platform}",
            [replace(table, typed_observations), quarantine_records(store, rejects)],
        )


def quarantine_feeds(store: StateStore, platforms: Sequence[str] = PLATFORMS) -> None:
    """Quarantine invalid feed records, reading only the ids from each payload."""
    _, rejects = split_rejects(Views(store, platforms).records())
    store.commit("quarantine", [quarantine_records(store, rejects.distinct())])


def merge_feed(store: StateStore, platform: str, now: datetime) -> None:
    """Upsert every run that a platform reported up to ``now`` into the run table, and log the failures."""
    views = Views(store, [platform])
    with scratch_scope(store.spark):
        observations = filter_observed_as_of(views.observations(), now)
        raw_milestones = observations.groupBy("run_id").agg(
            *run_state.milestone_aggregates()
        )
        milestones = materialize(run_state.mask_milestones(raw_milestones, store.rules))
        updates = with_run_url(
            run_state.milestones_to_updates(milestones, now),
            views.registry,
            store.rules,
        )
        failures = with_run_url(
            run_state.milestones_to_failures(milestones, now),
            views.registry,
            store.rules,
        )
        changes = [
            replace("runs", run_state.upsert_runs(views.runs, updates)),
            append(
                "failure_log",
                run_state.get_unlogged_failures(
                    failures, store.read("failure_log"), store.rules
                ),
            ),
        ]
        store.commit(f"merge-{platform}", changes)


def log_failures(store: StateStore, now: datetime) -> DataFrame:
    """Log all unlogged failures on both platforms as of ``now`` and return the new rows."""
    views = Views(store)
    failures = run_state.get_first_failures(
        filter_observed_as_of(views.failed_observations(), now), "job_parameters"
    )
    failures_with_url = with_run_url(
        run_state.to_run_events(mask_runs(failures, store.rules), now),
        views.registry,
        store.rules,
    )
    entries = run_state.get_unlogged_failures(
        failures_with_url, store.read("failure_log"), store.rules
    )
    return store.commit("log-failures", [append("failure_log", entries)])["failure_log"]
