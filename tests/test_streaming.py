"""Streaming state and notifications are independent of arrival order, batch size, duplicates and restarts."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path
from random import Random

import pytest

from runwatch import StateStore
from runwatch.plans import maintenance, registration
from runwatch.streaming import (
    config_changes,
    notifications,
    recoveries,
    run_state,
    signals,
)
from runwatch.streaming.runner import Pace
from tests.support.builders import (
    TODAY,
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    initial,
    job_registration,
    job_answer,
    append_table_file,
    registration_request,
    collect_rows,
    query_reference_rows,
    stored_run,
)
from tests.support.tangle import RandomDataset


@pytest.fixture
def after_rough_ride(spark, folder_with, store_on, stopped_at_commit):
    """Run a stream over shuffled feeds in micro-batches, interrupting it once before a commit and once just after."""

    def run_with_restarts(start_stream, **overrides) -> tuple[StateStore, str]:
        tables = RandomDataset(seed=1, runs=400).tables() | overrides
        batches_by_feed = {}
        for feed in ("flow_feed", "job_feed", "registration_requests"):
            Random(2).shuffle(tables[feed])
            tables[feed], *batches_by_feed[feed] = (
                tables[feed][index::4] for index in range(4)
            )
        input_dir = folder_with(**tables)
        store_root = store_on(input_dir).root

        def append_batch(index: int) -> None:
            for feed, batches in batches_by_feed.items():
                append_table_file(Path(input_dir), feed, batches[index])

        def run_stream() -> None:
            start_stream(
                StateStore(spark, store_root, input_dir), pace=Pace(max_files=1)
            ).awaitTermination()

        append_batch(0)
        with stopped_at_commit(after=1):
            run_stream()
        append_batch(1)
        with stopped_at_commit(published=True):
            run_stream()
        append_batch(2)
        run_stream()
        return StateStore(spark, store_root), input_dir

    return run_with_restarts


@pytest.fixture
def step_by_step(folder_with, store_on):
    """Provide a factory for functions that append flow events, run a stream to completion and return the store."""

    def make_batch_processor(start_stream, **tables):
        input_dir = folder_with(**tables)
        store = store_on(input_dir)

        def process_batch(*events: dict) -> StateStore:
            append_table_file(Path(input_dir), "flow_feed", events)
            start_stream(store).awaitTermination()
            return store

        return process_batch

    return make_batch_processor


def assert_table_matches_sql(
    store: StateStore, table: str, input_dir: str, query_name: str
) -> list[dict]:
    expected = query_reference_rows(input_dir, query_name)
    assert_same_rows(collect_rows(store.read(table).select(*expected[0])), expected)
    return expected


def run_ids(rows) -> list[str]:
    return sorted(row["run_id"] or "" for row in rows)


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (signals.stream_long_running, "overdue_runs"),
        (signals.stream_hourly_status, "hourly_status"),
        (signals.stream_missed_slots, "missed_slots"),
        (signals.stream_failure_bursts, "failure_bursts"),
    ],
)
def test_signal_streams_match_reference_sql(after_rough_ride, start, table):
    store, input_dir = after_rough_ride(start)
    assert_table_matches_sql(store, table, input_dir, start.__name__)


def test_job_alerts_are_sent_and_logged_once(after_rough_ride):
    store, input_dir = after_rough_ride(notifications.stream_job_alerts)
    alerted_runs = assert_table_matches_sql(
        store, "alerted_job_runs", input_dir, "stream_job_alerts"
    )
    assert run_ids(collect_rows(store.read("outbox"))) == run_ids(alerted_runs)
    assert run_ids(collect_rows(store.read("alert_log"))) == run_ids(
        [*alerted_runs, *collect_rows(initial(store, "alert_log"))]
    )


def test_incident_tickets_and_failure_alerts_are_sent_once(after_rough_ride):
    store, input_dir = after_rough_ride(
        notifications.stream_incidents, runs=[], incident_log=[]
    )
    incidents = assert_table_matches_sql(
        store, "incidents", input_dir, "stream_incidents"
    )
    outbox_df = store.read("outbox")
    alerted_run_ids = run_ids(collect_rows(outbox_df.filter("channel = 'flow_alert'")))
    assert len(alerted_run_ids) == len(set(alerted_run_ids))
    # Sent messages cannot be retracted when late data reassigns a failure to another day or an unregistered flow.
    assert set(run_ids(query_reference_rows(input_dir, "first_flow_failures"))) <= set(
        alerted_run_ids
    )
    local_day_expr = "to_date(cycle_time + INTERVAL 330 MINUTE)"
    ticket_keys = list(
        map(
            tuple,
            outbox_df.filter("channel = 'incident'")
            .selectExpr("instance", "job_id", local_day_expr)
            .collect(),
        )
    )
    assert (
        len(ticket_keys) == len(set(ticket_keys)) == store.read("incident_log").count()
    )
    assert {
        (row["instance"], row["job_id"], row["local_day"]) for row in incidents
    } <= set(ticket_keys)


def test_repair_is_rolled_back_when_rerun_later_reports_failure(step_by_step):
    failed_run = stored_run("f", "FAILURE", end_time=utc_time("09:00"))
    start_stream = partial(recoveries.stream_recoveries, day=TODAY)
    process_batch = step_by_step(
        start_stream,
        flow_registry=[flow_registration()],
        runs=[failed_run],
        failure_log=[failed_run] * 2,
    )
    store = process_batch(
        flow_answer("r", "Succeeded", utc_time("10:30"), utc_time("10:00"))
    )
    assert (
        run_ids(collect_rows(store.read("runs"))),
        store.read("failure_log").count(),
    ) == (["r"], 0)
    store = process_batch(
        flow_answer("r", "Failed", utc_time("10:35"), utc_time("10:00"))
    )
    for table in ("runs", "failure_log"):
        assert_same_rows(
            collect_rows(store.read(table)), collect_rows(initial(store, table))
        )
    assert store.read("repairs").isEmpty()


def test_late_event_retracts_missed_slot(step_by_step):
    process_batch = step_by_step(
        signals.stream_missed_slots,
        flow_registry=[flow_registration(schedule="06:00,09:00")],
    )
    store = process_batch(flow_answer("other", "Queued", utc_time("12:00")))
    assert collect_by_key(store.read("missed_slots"), "due_at", "closed_at") == {
        utc_time("06:00"): utc_time("09:00")
    }
    assert (
        process_batch(flow_answer("r", "Queued", utc_time("08:05"), utc_time("08:00")))
        .read("missed_slots")
        .isEmpty()
    )


def test_ingests_new_file_with_old_modification_time(folder_with, store_on):
    input_dir = Path(
        folder_with(flow_feed=[flow_answer("new", "Queued", utc_time("12:00"))])
    )
    store = store_on(str(input_dir))
    signals.stream_hourly_status(store).awaitTermination()
    append_table_file(
        input_dir, "flow_feed", [flow_answer("restored", "Queued", utc_time("12:30"))]
    )
    os.utime(max((input_dir / "flow_feed.parquet").iterdir()), (0, 0))
    signals.stream_hourly_status(store).awaitTermination()
    assert collect_by_key(store.read("hourly_status"), "status", "run_count") == {
        "QUEUED": 2
    }


def test_late_failure_merges_two_bursts(step_by_step):
    def make_failure_events(*times: str) -> list[dict]:
        return [
            flow_answer(time_str, "Failed", utc_time(time_str), pipeline_name=time_str)
            for time_str in times
        ]

    process_batch = step_by_step(signals.stream_failure_bursts)
    store = process_batch(*make_failure_events("10:00", "10:14", "10:29", "10:31"))
    assert collect_by_key(store.read("failure_bursts"), "first_seen", "job_count") == {
        utc_time("10:00"): 2,
        utc_time("10:29"): 2,
    }
    store = process_batch(*make_failure_events("09:50", "10:20"))
    assert collect_by_key(store.read("failure_bursts"), "first_seen", "job_count") == {
        utc_time("09:50"): 6
    }


@pytest.mark.parametrize(
    ("start", "table", "result"),
    [
        (notifications.stream_job_alerts, "outbox", "FAILED"),
        (signals.stream_long_running, "overdue_runs", None),
    ],
)
def test_running_stream_tracks_newly_registered_job(
    spark, folder_with, store_on, start, table, result
):
    input_dir = folder_with(
        registration_requests=[
            registration_request(1, "job", job_registration(estimated_duration=5))
        ]
    )
    store = store_on(input_dir)
    query = start(store, Pace("1 second"))
    try:
        query.processAllAvailable()
        registration.register_jobs(StateStore(spark, store.root, input_dir))
        append_table_file(
            Path(input_dir),
            "job_feed",
            [job_answer(1, result, utc_time("12:00"), utc_time("09:00"))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert run_ids(collect_rows(store.read(table))) == ["1"]


def test_secrets_stay_masked_after_repair_and_rollback(step_by_step):
    # The password is a dummy test value.
    failed_run = stored_run(
        "f",
        "FAILURE",
        end_time=utc_time("09:00"),
        job_parameters='{"password":"clear"}',
    )
    start_stream = partial(recoveries.stream_recoveries, day=TODAY)
    process_batch = step_by_step(
        start_stream,
        flow_registry=[flow_registration()],
        runs=[failed_run],
        failure_log=[failed_run],
    )
    maintenance.scrub_secrets(
        process_batch(flow_answer("r", "Queued", utc_time("10:00")))
    )
    masked_parameters = '{"password":"***MASKED***"}'
    store = process_batch(
        flow_answer("r", "Succeeded", utc_time("10:30"), utc_time("10:00"))
    )
    assert collect_by_key(store.read("runs"), "run_id", "job_parameters") == {
        "r": masked_parameters
    }
    store = process_batch(
        flow_answer("r", "Failed", utc_time("10:35"), utc_time("10:00"))
    )
    for table in ("runs", "failure_log"):
        assert collect_by_key(store.read(table), "run_id", "job_parameters") == {
            "f": masked_parameters
        }


def test_run_state_preserves_parameters_of_existing_run(step_by_step):
    process_batch = step_by_step(
        run_state.stream_run_state,
        runs=[stored_run("old", "RUNNING", job_parameters="{}")],
    )
    store = process_batch(
        *(
            flow_answer(run_id, "Succeeded", utc_time("10:00"), parameters={"n": 1})
            for run_id in ("old", "new")
        )
    )
    expected = {"old": ("SUCCESS", "{}"), "new": ("SUCCESS", '{"n":1}')}
    assert (
        collect_by_key(store.read("runs"), "run_id", "status", "job_parameters")
        == expected
    )


def test_late_requests_and_failures_update_decisions_without_duplicate_alerts(
    after_rough_ride, store_on
):
    store, input_dir = after_rough_ride(config_changes.stream_config_changes)
    decisions = assert_table_matches_sql(
        store, "judged_failures", input_dir, "stream_config_changes"
    )
    sent_messages = collect_by_key(store.read("outbox"), "message_key", "run_id")
    assert {
        f"failure_alert/{row['platform']}/{row['run_id']}"
        for row in decisions
        if row["alert"]
    } <= set(sent_messages)
    baseline_store = store_on(input_dir)
    config_changes.stream_config_changes(baseline_store).awaitTermination()
    for table in ("flow_registry", "job_registry"):
        assert_same_rows(
            collect_rows(store.read(table)), collect_rows(baseline_store.read(table))
        )


def test_failure_is_evaluated_against_point_in_time_config(step_by_step):
    flow_key = {"pipeline_name": "load", "data_factory": "fac"}
    requests = [
        registration_request(9, "flow", flow_key | {"data_product": "Fleet"}, "09:00"),
        registration_request(
            2,
            "flow",
            flow_key | {"is_tracking": "N", "incident_creation": "mistyped"},
            "10:00",
        ),
        registration_request(
            3,
            "flow",
            flow_key
            | {"is_tracking": "Y", "incident_creation": None, "data_product": ""},
            "11:00",
        ),
    ]
    process_batch = step_by_step(
        config_changes.stream_config_changes, registration_requests=requests
    )
    store = process_batch(
        *(
            flow_answer(time_str, "Failed", utc_time(time_str))
            for time_str in ("08:59", "09:00", "10:30", "11:00")
        )
    )
    decisions_df = store.read("judged_failures")
    assert collect_by_key(
        decisions_df, "run_id", "request_id", "alert", "incidents_on", "data_product"
    ) == {
        "08:59": (None, False, False, "Unknown"),
        "09:00": (9, True, True, "Fleet"),
        "10:30": (2, False, True, "Fleet"),
        "11:00": (3, True, False, "Unknown"),
    }
    registrations = collect_by_key(
        store.read("flow_registry"), "job_type", "is_tracking", "incident_creation"
    )
    assert registrations == {"flow": ("Y", None)}
