"""End-to-end tests for monitor cycles, covering incidents, alerts and the outbox."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from runwatch import FLOW, JOB
from runwatch.operators import snapshots
from runwatch.plans.monitor import run_cycle, run_tick, write_outbox
from runwatch.plans.recheck import run_recheck
from runwatch.queries import notifications
from runwatch.sources.feeds import READERS
from tests.support.builders import (
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_registration,
    job_answer,
    append_table_file,
    collect_rows,
)

OUTPUT_TABLES = (
    "runs",
    "failure_log",
    "incident_log",
    "alert_log",
    "outbox",
    "quarantine",
)


def read_payloads(store, channel: str) -> dict[str, dict]:
    raw_payloads = collect_by_key(
        store.read("outbox").filter(f"channel = '{channel}'"), "run_id", "payload"
    )
    return {run_id: json.loads(payload) for run_id, payload in raw_payloads.items()}


def test_flow_lifecycle_with_recovery_and_repeat_failure(folder_with, store_on):
    feed = [
        flow_answer("r1", "InProgress", utc_time("09:04"), utc_time("09:01")),
        flow_answer(
            "r1",
            "Failed",
            utc_time("09:29"),
            utc_time("09:01"),
            utc_time("09:28"),
            message="It's full",
        ),
        flow_answer(
            "r2", "Succeeded", utc_time("10:21"), utc_time("10:00"), utc_time("10:20")
        ),
        flow_answer(
            "r3", "Failed", utc_time("14:09"), utc_time("14:01"), utc_time("14:08")
        ),
    ]
    store = store_on(
        folder_with(
            flow_registry=[flow_registration(schedule="09:00,14:00")], flow_feed=feed
        )
    )

    def read_runs() -> dict:
        return collect_by_key(store.read("runs"), "run_id", "status", "schedule")

    run_cycle(store, FLOW, utc_time("09:05"))
    assert read_runs() == {"r1": ("RUNNING", "09:00")}

    run_cycle(store, FLOW, utc_time("09:30"))
    run_cycle(store, FLOW, utc_time("09:35"))
    assert read_runs() == {"r1": ("FAILURE", "09:00")}
    assert collect_by_key(
        store.read("failure_log"), "error_message", "failed_time"
    ) == {"It's full": utc_time("09:30")}

    assert run_recheck(store, utc_time("10:30")) == {FLOW: 1, JOB: 0}
    assert read_runs() == {"r2": ("SUCCESS", "09:00")}
    assert store.read("failure_log").isEmpty()

    run_cycle(store, FLOW, utc_time("14:10"))
    (incident,) = collect_by_key(store.read("incident_log"), "incident", "job_id")
    labels = {
        run_id: alert["incidentNumber"]
        for run_id, alert in read_payloads(store, "flow_alert").items()
    }
    assert labels == {
        "r1": incident,
        "r3": f"Incident already created today - {incident}",
    }
    (ticket,) = read_payloads(store, "incident").values()
    assert (
        ticket["short_description"]
        == "Unknown | load has failed on 18-Mar-2025. Please take action."
    )
    assert ticket["cmdb_ci"] is None and "assigned_to" not in ticket


def test_deduplicates_alerts_for_job_run_polled_by_two_slots(folder_with, store_on):
    feed = [
        job_answer(
            1, "TIMEDOUT", utc_time("09:09"), utc_time("09:06"), utc_time("09:08")
        )
    ]
    store = store_on(
        folder_with(
            job_registry=[job_registration(schedule="09:05,09:00", data_product="")],
            job_feed=feed,
        )
    )
    for cycle_time in ("09:10", "09:15"):
        run_cycle(store, JOB, utc_time(cycle_time))
    assert collect_by_key(store.read("runs"), "schedule", "modified_at") == {
        "09:05": utc_time("09:15")
    }
    assert collect_by_key(store.read("alert_log"), "run_id", "created_at") == {
        "1": utc_time("09:10")
    }
    reason = "No failure message available"
    expected_alert = {
        "dataProduct": "Unknown",
        "jobName": "Job 7",
        "jobId": "7",
        "failureReason": reason,
        "runUrl": "",
    }
    assert read_payloads(store, "job_alert") == {"1": expected_alert}


def test_one_incident_per_flow_and_local_day(spark, folder_with):
    feed = [
        flow_answer(poll_time, "Failed", utc_time(poll_time))
        for poll_time in ("10:00", "18:29", "18:30")
    ]
    feed += [
        flow_answer(name, "Failed", utc_time("10:00"), pipeline_name=name)
        for name in ("quiet", "unregistered")
    ]
    folder = folder_with(
        flow_registry=[
            flow_registration(),
            flow_registration("quiet", incident_creation=None),
        ],
        flow_feed=feed,
    )
    assert collect_by_key(
        notifications.incident_decisions(spark, folder),
        "run_id",
        "decision",
        "opened_by",
    ) == {
        "10:00": ("NEW", "10:00"),
        "18:29": ("DUPLICATE", "10:00"),
        "18:30": ("NEW", "18:30"),
        "quiet": ("DISABLED", None),
    }


@pytest.mark.parametrize(
    ("configured", "route"),
    [
        (["Fleet", "Default"], ("product", "Operations", None)),
        (["Default"], ("default", "Night crew", "u9")),
        ([], ("none", "Operations", None)),
    ],
)
def test_routing_falls_back_per_row_not_per_column(
    spark, folder_with, configured, route
):
    contacts = {
        "Fleet": {"owner": ""},
        "Default": {"owner": "Night crew", "assignee_id": "u9"},
    }
    folder = folder_with(
        flow_registry=[flow_registration(data_product="Fleet")],
        product_config=[{"data_product": name} | contacts[name] for name in configured],
        flow_feed=[flow_answer("r", "Failed", utc_time("10:00"))],
    )
    routing_df = notifications.flow_failure_routing(spark, folder)
    assert collect_by_key(routing_df, "run_id", "route", "owner", "assignee_id") == {
        "r": route
    }


def test_cycle_replay_is_idempotent_and_preserves_other_cycles(tangled, store_on):
    store = store_on(tangled)
    write_outbox(store, utc_time("21:55"))
    original_files = {
        path: Path(path.removeprefix("file:")).read_bytes()
        for path in store.read("outbox").inputFiles()
    }
    write_outbox(store, utc_time("22:00"))
    rows_before_replay = collect_rows(store.read("outbox"))
    write_outbox(store, utc_time("21:55"))
    assert {message["cycle_time"] for message in rows_before_replay} == {
        utc_time("21:55"),
        utc_time("22:00"),
    }
    assert_same_rows(collect_rows(store.read("outbox")), rows_before_replay)
    for path, content in original_files.items():
        assert "/outbox/commit=cycle-20250318T215500Z" in path
        assert Path(path.removeprefix("file:")).read_bytes() == content


def test_incremental_cycle_parses_only_new_files_and_masks_only_polled_runs(
    folder_with, store_on, monkeypatch
):
    def track_row_counts(func, counts: list):
        return lambda df, rules: counts.append(df.count()) or func(df, rules)

    # The password is a dummy test value.
    initial_feed = [
        flow_answer(
            f"old{n}", "Succeeded", utc_time("06:00"), parameters={"password": "clear"}
        )
        for n in range(50)
    ]
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00")], flow_feed=initial_feed
    )
    store = store_on(folder)
    parsed_counts = []
    masked_counts = []
    run_cycle(store, FLOW, utc_time("09:00"))
    append_table_file(
        Path(folder),
        "flow_feed",
        [
            flow_answer(f"new{n}", "Queued", utc_time("09:04"), utc_time("09:01"))
            for n in range(3)
        ],
    )
    monkeypatch.setitem(READERS, FLOW, track_row_counts(READERS[FLOW], parsed_counts))
    monkeypatch.setattr(
        snapshots, "mask_runs", track_row_counts(snapshots.mask_runs, masked_counts)
    )
    run_cycle(store, FLOW, utc_time("09:05"))
    assert (parsed_counts, masked_counts) == ([3, 1], [1])
    assert store.read("reported_runs").count() == 53 and "clear" not in str(
        collect_rows(store.read("reported_runs"))
    )
