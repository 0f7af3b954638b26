"""Small query test cases covering ties and nulls, with expected results derived by hand from the business rules."""

from __future__ import annotations

import pytest

from runwatch.queries.catalog import QUERIES
from tests.support.builders import (
    TODAY,
    YESTERDAY,
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_registration,
    job_answer,
    collect_rows,
    stored_run,
)


@pytest.fixture
def run(spark, folder_with):
    """Return a function that runs a named query against the given input tables."""
    return lambda name, **tables: QUERIES[name](spark, folder_with(**tables))


@pytest.mark.parametrize(
    "name",
    """job_error_messages failure_log_append flow_failure_routing incident_decisions incident_tickets flow_alerts
    incident_log_append job_alerts alert_log_append stream_job_alerts stream_failure_bursts stream_incidents""".split(),
)
def test_recognizes_already_normalized_failure_status(run, name):
    result_df = run(
        name,
        flow_registry=[flow_registration()],
        job_registry=[job_registration()],
        flow_feed=[
            flow_answer(
                f"r-{pipeline}", "Failure", utc_time("10:00"), pipeline_name=pipeline
            )
            for pipeline in ("load", "b")
        ],
        job_feed=[job_answer(1, "FAILURE", utc_time("10:00"))],
    )
    assert result_df.count() == (3 if name == "failure_log_append" else 1)


@pytest.mark.parametrize(
    ("platform", "answer", "failed", "running"),
    [
        ("flow", flow_answer, "Failed", "InProgress"),
        ("job", job_answer, "FAILED", None),
    ],
)
def test_upsert_takes_immutable_fields_from_first_event_and_mutable_fields_from_last(
    run, platform, answer, failed, running
):
    feed = [
        answer("new", running, utc_time("10:00")),
        answer("new", failed, utc_time("10:00"), utc_time("09:50"), utc_time("09:59")),
        answer("old", running, utc_time("10:00"), utc_time("09:55")),
        answer("future", running, utc_time("22:00:01")),
    ]
    time_fields = {
        "start_time": utc_time("08:00"),
        "end_time": utc_time("08:30"),
        "as_of_date": YESTERDAY,
    }
    runs = [stored_run("old", "SUCCESS", **time_fields), stored_run("unseen", None)]
    merged_df = run(f"{platform}_run_upsert", runs=runs, **{f"{platform}_feed": feed})
    assert collect_by_key(
        merged_df,
        "run_id",
        "status",
        "start_time",
        "end_time",
        "modified_at",
        "as_of_date",
    ) == {
        "new": ("FAILURE", None, utc_time("09:59"), utc_time("22:00"), TODAY),
        "old": ("RUNNING", utc_time("08:00"), None, utc_time("22:00"), YESTERDAY),
        "unseen": (None, None, None, None, TODAY),
    }


def test_failure_log_keeps_first_message_per_run(run):
    run_messages = [
        ("a", "first"),
        ("a", "second"),
        ("b", ""),
        ("c", None),
        ("logged", "newer"),
    ]
    failure_log_df = run(
        "failure_log_append",
        failure_log=[
            stored_run("logged", None, error_message="older"),
            stored_run(None, None),
        ],
        flow_feed=[
            flow_answer(run_id, "Failed", utc_time("10:00"), message=message)
            for run_id, message in run_messages
        ],
    )
    assert collect_by_key(failure_log_df, "run_id", "error_message", "added") == {
        "a": ("first", True),
        "b": (None, True),
        "c": ("No failure message available", True),
        "logged": ("older", False),
        None: (None, False),
    }


def test_compaction_keeps_last_modified_row_and_breaks_ties_by_end_time(run):
    history = [
        stored_run("a", "SUCCESS"),
        stored_run(
            "a", "Failed", modified_at=utc_time("10:00"), end_time=utc_time("09:00")
        ),
        stored_run("a", "RUNNING", modified_at=utc_time("10:00")),
        *[stored_run("b", None)] * 2,
        stored_run(None, "SUCCESS"),
    ]
    compacted_df = run("history_compaction", run_history=history)
    assert collect_by_key(compacted_df, "run_id", "status", "versions") == {
        "a": ("FAILURE", 3),
        "b": (None, 2),
    }


def test_scrub_masks_all_secrets_and_preserves_other_values(run):
    # The secrets and malformed JSON strings are dummy test values.
    preserved_fields = f' "n": {"1234567890" * 4}12, "e": 1e400, "f": 1.0, "in": {{"token": [1, "}},\\""]}}'
    expected = {
        None: ("empty", 0, None),
        "{ }": ("clean", 0, "{ }"),
        f'{{"\\u0041uth": null,{preserved_fields}}}': (
            "masked",
            1,
            f'{{"\\u0041uth":"***MASKED***",{preserved_fields}}}',
        ),
        '{"password":"clear","password":"***MASKED***"}': (
            "masked",
            1,
            '{"password":"***MASKED***","password":"***MASKED***"}',
        ),
        '{}, "end of the JSON text", {"password": "clear"}': ("unreadable", 0, None),
        '{"token": "cut': ("unreadable", 0, None),
    }
    scrubbed_df = run(
        "stored_secret_scrub",
        runs=[
            stored_run(str(raw_json), None, job_parameters=raw_json)
            for raw_json in expected
        ],
    )
    actual = collect_by_key(
        scrubbed_df, "run_id", "outcome", "masked_count", "job_parameters"
    )
    assert actual == {str(raw_json): outcome for raw_json, outcome in expected.items()}


def test_job_worklist_includes_due_slots_and_active_runs(run):
    def make_job_run(run_id: str, status: str | None, **fields) -> dict:
        return stored_run(run_id, status, job_id="7", instance="ws", **fields)

    runs = [
        make_job_run("done", None, schedule=" 21:45"),
        make_job_run("open", "queued"),
        make_job_run("flows-only", "InProgress"),
        make_job_run(
            "evening", "RUNNING", as_of_date=YESTERDAY, start_time=utc_time("18:00", 17)
        ),
        make_job_run("undated", "RUNNING", as_of_date=YESTERDAY),
    ]
    registry = [
        job_registration(schedule="21:29:59, 21:30,21:45,22:00,22:01,nightly"),
        job_registration("8", schedule="22:00", is_tracking="N"),
    ]
    worklist_rows = collect_rows(run("job_worklist", job_registry=registry, runs=runs))
    work_items = sorted((row["run_id"], row["schedule"]) for row in worklist_rows)
    assert work_items == [("0", "21:30"), ("0", "22:00"), ("evening", ""), ("open", "")]


def test_latest_runs_breaks_ties_by_descending_id_and_sorts_null_start_times_last(run):
    start_times = {
        9: utc_time("09:00"),
        10: utc_time("09:00"),
        11: None,
        1: utc_time("09:01"),
    }
    feed = [
        job_answer(run_id, None, utc_time("10:00"), start_time)
        for run_id, start_time in start_times.items()
    ]
    latest_runs_df = run("latest_runs", job_feed=feed)
    assert collect_by_key(latest_runs_df, "recency", "run_id") == {
        1: "1",
        2: "9",
        3: "10",
        4: "11",
    }


def test_kpis_and_trends_use_local_date(run):
    tables = {
        "flow_registry": [
            flow_registration(estimated_duration=10),
            flow_registration(),
            flow_registration("idle"),
        ],
        "runs": [
            stored_run("a", "InProgress", start_time=utc_time("18:30")),
            stored_run(
                "b", "Failed", start_time=utc_time("18:29"), end_time=utc_time("18:31")
            ),
            stored_run(
                "c", "SUCCESS", start_time=utc_time("19:00"), end_time=utc_time("19:15")
            ),
            stored_run("d", "SUCCESS"),
        ],
        "run_history": [stored_run("c", "success", start_time=utc_time("19:00"))],
        "failure_log": [stored_run("b", None, start_time=utc_time("18:29"))],
    }
    kpis = collect_by_key(
        run("status_kpis", **tables),
        "data_product",
        "running",
        "completed",
        "failed",
        "not_started",
    )
    assert kpis == {None: (1, 1, 0, 1)}
    trends = collect_by_key(
        run("daily_trends", **tables),
        "report_date",
        "run_count",
        "long_running_count",
        "failure_count",
    )
    assert trends == {
        TODAY: (2, 0, 1),
        utc_time("00:00", 19).date(): (6, 1, 0),
        None: (2, 0, 0),
    }


def test_registry_audit_counts_registrations_per_problem(run):
    valid_fields = {
        "schedule": "9:00",
        "estimated_duration": 1,
        "data_product": "Fleet",
    }
    audit_df = run(
        "registry_audit",
        product_config=[{"data_product": "Fleet"}],
        flow_registry=[
            flow_registration(**valid_fields),
            flow_registration(),
            flow_registration("7", **valid_fields | {"schedule": "9:00,"}),
        ],
        job_registry=[
            job_registration(**valid_fields),
            job_registration("8 ", **valid_fields),
        ],
    )
    assert {
        (row["instance"], row["job_id"], row["problem"], row["registrations"])
        for row in collect_rows(audit_df)
    } == {
        ("fac", "load", "repeated", 2),
        *(
            ("fac", "load", problem, 1)
            for problem in ("no_schedule", "no_estimate", "unconfigured_product")
        ),
        ("fac", "7", "bad_slot", 1),
        ("fac", "7", "shared_id", 1),
        ("ws", "7", "shared_id", 1),
        ("ws", "8 ", "padded_id", 1),
    }


def test_audits_reconcile_feed_with_stored_tables(run):
    run_pipelines = [
        ("same", "load"),
        ("moved", "load"),
        ("missed", "load"),
        ("p", "paused"),
        ("s", "stranger"),
    ]
    tables = {
        "flow_registry": [
            flow_registration(),
            flow_registration(is_tracking=None),
            flow_registration("paused", is_tracking="N"),
        ],
        "flow_feed": [
            flow_answer(run_id, "Failed", utc_time("10:00"), pipeline_name=pipeline)
            for run_id, pipeline in run_pipelines
        ],
        "runs": [
            stored_run("same", "failure"),
            stored_run("moved", "RUNNING"),
            stored_run("gone", None),
        ],
    }
    untracked_jobs = collect_by_key(
        run("unwatched_jobs", **tables),
        "job_id",
        "reason",
        "failure_count",
        "last_start",
    )
    assert untracked_jobs == {
        "paused": ("not_tracked", 1, None),
        "stranger": ("unregistered", 1, None),
    }
    assert list(
        collect_by_key(run("unrecorded_failures", **tables), "run_id", "job_id")
    ) == ["missed"]
    differences = collect_by_key(
        run("state_reconciliation", **tables), "run_id", "finding", "still_polled"
    )
    assert differences == {"moved": ("status", True), "gone": ("not_reported", False)}


def test_notification_audit_finds_missing_and_duplicate_messages(run):
    tickets = [
        ("A", "18:29"),
        ("A", "18:29"),
        ("B", "18:30"),
        ("C", "23:00"),
        (None, "23:00"),
    ]
    audit_df = run(
        "notification_audit",
        job_registry=[job_registration()],
        run_history=[
            stored_run(run_id, "Failed", job_id="7", instance="ws")
            for run_id in ("never", "once", None)
        ],
        alert_log=[
            {"run_id": run_id} for run_id in ("once", "twice", "twice", None, None)
        ],
        incident_log=[
            stored_run(None, None, incident=incident_id, created_at=utc_time(time_str))
            for incident_id, time_str in tickets
        ],
    )
    expected = {
        "never": ("missing_alert", 0),
        "twice": ("repeated_alert", 2),
        "load": ("repeated_incident", 2),
    }
    assert collect_by_key(audit_df, "subject", "finding", "entries") == expected


def test_slot_matches_earliest_start_within_window(run):
    start_times = {
        9: "09:00:01.9",
        10: "09:00:01.9",
        1: "08:59:59",
        2: "10:30",
        3: "11:30:01",
    }
    feed = [
        job_answer(run_id, None, utc_time("12:00"), utc_time(time_str))
        for run_id, time_str in start_times.items()
    ]
    feed.append(job_answer(4, None, utc_time("12:00")))
    adherence_df = run(
        "slot_adherence",
        job_registry=[job_registration(schedule="9:0,09:00,10:00,11:00,12:01")],
        job_feed=feed,
    )
    assert collect_by_key(
        adherence_df, "due_at", "run_id", "delay_seconds", "missed"
    ) == {
        utc_time("09:00"): ("10", 1, False),
        utc_time("10:00"): ("2", 1800, False),
        utc_time("11:00"): (None, None, True),
    }


def test_failure_streak_ends_only_on_success_and_breaks_ties_by_run_id(run):
    outcomes = [
        ("a", "FAILURE", "01:00"),
        ("b", None, "02:00"),
        ("c", "Failed", "03:00"),
        ("c", "SUCCESS", "09:00"),
        ("d", "success", "03:00"),
        ("e", "FAILED", "03:00"),
        ("f", "FAILURE", "04:00"),
    ]
    history = [
        stored_run(run_id, status, start_time=utc_time(time_str))
        for run_id, status, time_str in outcomes
    ]
    streaks_df = run(
        "failure_streaks", run_history=history, runs=[stored_run("undated", "SUCCESS")]
    )
    assert collect_by_key(streaks_df, "first_run_id", "run_count", "ongoing") == {
        "a": (2, False),
        "e": (2, True),
    }
