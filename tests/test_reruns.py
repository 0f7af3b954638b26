"""Tests that every batch job is atomic and idempotent."""

from __future__ import annotations

import pytest

from runwatch import FLOW, JOB
from runwatch.plans import ingest, maintenance, notify, registration
from runwatch.queries.common import AS_OF
from tests.support.builders import assert_same_rows, collect_rows

# Maps each job name to its callable and the tables it modifies.
JOBS = {
    "ingest": (
        lambda store: ingest.ingest_feed(store, FLOW),
        "flow_observations",
        "quarantine",
    ),
    "quarantine": (ingest.quarantine_feeds, "quarantine"),
    "merge flows": (
        lambda store: ingest.merge_feed(store, FLOW, AS_OF),
        "runs",
        "failure_log",
    ),
    "merge jobs": (
        lambda store: ingest.merge_feed(store, JOB, AS_OF),
        "runs",
        "failure_log",
    ),
    "log failures": (lambda store: ingest.log_failures(store, AS_OF), "failure_log"),
    "flow incidents": (notify.raise_flow_incidents, "incident_log", "outbox"),
    "job alerts": (notify.alert_job_failures, "alert_log", "outbox"),
    "register jobs": (
        registration.register_jobs,
        "flow_registry",
        "job_registry",
        "refused_requests",
    ),
    "register products": (
        registration.register_products,
        "product_config",
        "refused_requests",
    ),
    "archive": (
        lambda store: maintenance.archive_old_runs(store, AS_OF),
        "runs",
        "run_history",
    ),
    "compact history": (
        maintenance.compact_history,
        "run_history",
        "unidentified_history",
    ),
    "scrub": (maintenance.scrub_secrets, "runs"),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_is_atomic_and_idempotent(tangled, store_on, stopped_at_commit, name):
    run_job, *tables = JOBS[name]
    store = store_on(tangled)

    def snapshot_tables() -> dict[str, list[dict]]:
        store.refresh()
        return {
            table: sorted(collect_rows(store.read(table)), key=str) for table in tables
        }

    initial_snapshot = snapshot_tables()
    with stopped_at_commit():
        run_job(store)
    assert snapshot_tables() == initial_snapshot

    run_job(store)
    first_run_snapshot = snapshot_tables()
    run_job(store)
    for table, rerun_rows in snapshot_tables().items():
        assert first_run_snapshot[table] != initial_snapshot[table]
        assert_same_rows(rerun_rows, first_run_snapshot[table])
