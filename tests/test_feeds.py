"""Tests for parsing raw feed payloads. All malformed payloads and secrets are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from runwatch import FLOW, JOB, Tables
from runwatch.plans import ingest
from runwatch.plans.views import Views
from runwatch.queries import feeds
from tests.support.builders import (
    feed_row,
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_record,
    collect_rows,
)


def make_flow_payloads(cases: dict[str, dict]) -> list[dict]:
    return [
        feed_row({"run_id": run_id, "pipeline_name": "load"} | fields)
        for run_id, fields in cases.items()
    ]


def make_job_payloads(cases: dict[str, dict]) -> list[dict]:
    return [
        feed_row({"run_id": run_id, "job_id": 7} | fields)
        for run_id, fields in cases.items()
    ]


def make_terminated_state(result_state, **fields) -> dict:
    return {"life_cycle_state": "TERMINATED", "result_state": result_state} | fields


def test_flow_timestamps_are_converted_to_utc_and_truncated_to_milliseconds(
    spark, folder_with
):
    expected = {
        "2025-03-18T10:00:00": utc_time("10:00"),
        "2025-03-18T10:00:00.9999999Z": utc_time("10:00:00.999"),
        "2025-03-18T10:00:00.123456789012+05:30": utc_time("04:30:00.123"),
        "2025-03-18T23:00:00.5-02:00": utc_time("01:00:00.500", day=19),
        "2025-02-30T10:00:00Z": None,
        "2025-03-18T24:00:00Z": None,
        "2025-03-18": None,
        "2025-03-18T10:00:00Z\n": None,
        "now": None,
    }
    folder = folder_with(
        flow_feed=make_flow_payloads({text: {"run_start": text} for text in expected})
    )
    assert (
        collect_by_key(feeds.flow_feed_ingest(spark, folder), "run_id", "start_time")
        == expected
    )


def test_normalizes_flow_statuses_and_error_messages(spark, folder_with):
    cases = {
        "plain": {"status": "FAILED", "message": " it's broken "},
        "empty": {"status": "Failed", "message": ""},
        "missing": {"status": "failed"},
        "mistyped": {"status": "Failed", "message": {"text": "nested"}},
        "spaced": {"status": "in Progress", "message": "ignored"},
        "other": {"status": "Canceling"},
        "number": {"status": 5},
    }
    result_df = feeds.flow_feed_ingest(
        spark, folder_with(flow_feed=make_flow_payloads(cases))
    )
    assert collect_by_key(result_df, "run_id", "status", "error_message") == {
        "plain": ("FAILURE", " it's broken "),
        "empty": ("FAILURE", None),
        "missing": ("FAILURE", "No failure message available"),
        "mistyped": ("FAILURE", "No failure message available"),
        "spaced": ("RUNNING", None),
        "other": ("CANCELING", None),
        "number": (None, None),
    }


def test_duplicate_json_key_keeps_last_value(spark, folder_with):
    payload = '{"run_id": "a", "pipeline_name": "load", "status": "Failed", "run_id": "b", "status": "Succeeded"}'
    result_df = feeds.flow_feed_ingest(
        spark, folder_with(flow_feed=[feed_row(payload)])
    )
    assert collect_by_key(result_df, "run_id", "status") == {"b": "SUCCESS"}


def test_quarantines_invalid_flow_records_with_first_matching_reason(
    spark, folder_with
):
    valid = '{"run_id": "r", "pipeline_name": "load"}'
    malformed = [
        None,
        "",
        " ",
        "<html>",
        "[]",
        "5",
        valid[:-1],
        f"{valid} x",
        f"{valid}]",
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    reasons = dict.fromkeys([*malformed, valid.replace('"', "'")], "bad_json") | {
        "{}": "no_job_id",
        '{"run_id": "r", "pipeline_name": 7}': "no_job_id",
        '{"run_id": "", "pipeline_name": "load"}': "no_run_id",
    }
    rows = [feed_row(payload) for payload in reasons]
    folder = folder_with(flow_feed=[*rows, *rows, feed_row(f" {valid}\n")])
    expected = {row["poll_id"]: reasons[row["payload"]] for row in rows}
    assert (
        collect_by_key(feeds.feed_quarantine(spark, folder), "poll_id", "reason")
        == expected
    )


def test_every_record_in_page_is_ingested_or_quarantined(folder_with, store_on):
    large_run_id = 10**25
    invalid_records = [
        None,
        {"job_id": 7.0, "run_id": 2},
        {"job_id": "7", "run_id": True},
    ]
    page = [job_record(1, None), *invalid_records, job_record(large_run_id, None)]
    rows = [
        feed_row({"runs": page}),
        feed_row({"runs": []}),
        feed_row({"runs": "none"} | job_record("bare", None)),
    ]
    store = store_on(folder_with(job_feed=rows * 2))
    for _ in range(2):
        ingest.ingest_feed(store, JOB)
    assert collect_by_key(store.read("job_observations"), "run_id", "position") == {
        "1": 0,
        str(large_run_id): 4,
        "bare": 0,
    }
    assert collect_by_key(store.read("quarantine"), "position", "reason") == {
        1: "bad_json",
        2: "no_job_id",
        3: "no_run_id",
    }


def test_normalizes_job_state_to_single_status(spark, folder_with):
    cases = {
        "newer wins": (
            {
                "status": {"life_cycle_state": "terminating"},
                "state": make_terminated_state("SUCCESS"),
            },
            "RUNNING",
        ),
        "no life cycle": (
            {
                "status": {"life_cycle_state": ""},
                "state": make_terminated_state("TIMEDOUT"),
            },
            "FAILURE",
        ),
        "plain text": (
            {"status": "see state", "state": {"life_cycle_state": "PENDING"}},
            "QUEUED",
        ),
        "internal": (
            {
                "state": {
                    "life_cycle_state": "INTERNAL_ERROR",
                    "result_state": "SUCCESS",
                }
            },
            "FAILURE",
        ),
        "other result": (
            {"state": make_terminated_state("Success_With_Failures")},
            "SUCCESS_WITH_FAILURES",
        ),
        "no result": ({"state": make_terminated_state(5)}, "UNKNOWN"),
        "blocked": ({"state": {"life_cycle_state": "BLOCKED"}}, "UNKNOWN"),
        "skipped": ({"state": {"life_cycle_state": "SKIPPED"}}, "SKIPPED"),
        "nothing": ({}, "UNKNOWN"),
    }
    folder = folder_with(
        job_feed=make_job_payloads(
            {name: fields for name, (fields, _) in cases.items()}
        )
    )
    expected = {name: status for name, (_, status) in cases.items()}
    assert (
        collect_by_key(feeds.job_feed_ingest(spark, folder), "run_id", "status")
        == expected
    )


def test_job_timestamps_must_be_positive_integers_before_year_10000(spark, folder_with):
    invalid_values = [
        0,
        -5,
        "junk",
        "1714567890000",
        1714567890000.5,
        253402300800000,
        10**30,
        None,
    ]
    cases = {
        repr(value): {"start_time": value} for value in [1714567890000, *invalid_values]
    }
    start_times = collect_by_key(
        feeds.job_feed_ingest(spark, folder_with(job_feed=make_job_payloads(cases))),
        "run_id",
        "start_time",
    )
    assert start_times == dict.fromkeys(cases) | {
        "1714567890000": datetime(2024, 5, 1, 12, 51, 30, tzinfo=UTC)
    }


def test_job_error_messages_fall_back_from_state_to_tasks(spark, folder_with):
    details = {"code": "FULL", "message": "from details"}
    tasks = [
        {
            "task_key": "a",
            "state": make_terminated_state("FAILED", state_message="one"),
        },
        {"task_key": "b", "state": make_terminated_state("FAILED")},
        {
            "task_key": "fine",
            "state": make_terminated_state("SUCCESS", state_message="done"),
        },
        "junk",
        {"status": make_terminated_state("timedout", termination_details=details)},
        {
            "task_key": "d",
            "state": make_terminated_state("FAILED", state_message="three"),
        },
        {
            "task_key": "e",
            "state": make_terminated_state("FAILED", state_message="four"),
        },
    ]
    cases = {
        "state": {
            "state": make_terminated_state(
                "FAILED", state_message="own", termination_details=details
            ),
            "tasks": tasks,
        },
        "termination": {
            "state": make_terminated_state(
                "FAILED", state_message="", termination_details=details
            )
        },
        "tasks": {"state": make_terminated_state("FAILED"), "tasks": tasks},
        "none": {"state": make_terminated_state("FAILED"), "tasks": "junk"},
        "not failed": {
            "state": make_terminated_state("CANCELED", state_message="stopped")
        },
    }
    result_df = feeds.job_error_messages(
        spark, folder_with(job_feed=make_job_payloads(cases))
    )
    assert collect_by_key(
        result_df, "message_source", "error_code", "error_message"
    ) == {
        "state": ("FULL", "own"),
        "termination": ("FULL", "from details"),
        "tasks": ("", "a: one; unknown_task: from details; d: three"),
        "none": ("", "No failure message available"),
    }


def test_detects_failure_status_across_case_and_unicode_variants(spark, folder_with):
    variants = ["fAiLeD", "TimedOut", "F\\u0041ILED", "fa\u0131led"]
    template = json.dumps(
        {"job_id": 7, "run_id": 1, "state": make_terminated_state("?")}
    )
    rows = [
        feed_row(template.replace("?", result_state))
        for result_state in [*variants, "SUCCESS"]
    ]
    views = Views(Tables(spark, folder_with(job_feed=rows)), [JOB])
    assert (
        views.failed_observations().count()
        == views.observations().filter("status = 'FAILURE'").count()
        == 4
    )


def test_normalizes_parameters_to_masked_name_value_pairs(spark, folder_with):
    mask = "***MASKED***"
    cases = {
        "list": (
            [{"name": "a", "value": 1}, {"key": "b", "default": 2}, {"z": 3}, 4],
            {"a": 1, "b": 2, "param_2": 3, "param_3": 4},
        ),
        "name only": ([{"name": "a"}], {"a": "a"}),
        "falsy": (
            [{"name": "", "key": 5, "parameterKey": "k", "value": False, "default": 1}],
            {"k": False},
        ),
        "repeated": (
            [{"name": "a", "value": 1}, {"name": "a", "value": None}],
            {"a": None},
        ),
        "nested": (
            [[1, 2], None, {}],
            {"param_0": [1, 2], "param_1": None, "param_2": None},
        ),
        "scalar": ("x", {"value": "x"}),
        "secrets": (
            {"DB_Password": "x", "author": None, "api-key": "x", "cfg": {"token": 1}},
            {"DB_Password": mask, "author": mask, "api-key": "x", "cfg": {"token": 1}},
        ),
        "none": (None, {}),
    }
    folder = folder_with(
        job_feed=make_job_payloads(
            {
                name: {"job_parameters": parameters}
                for name, (parameters, _) in cases.items()
            }
        )
    )
    actual = {name: {} for name in cases}
    for row in collect_rows(feeds.run_parameters_masked(spark, folder)):
        actual[row["run_id"]][row["name"]] = json.loads(row["value_json"])
    assert actual == {name: expected for name, (_, expected) in cases.items()}


def test_value_text_is_set_only_for_strings_integers_and_booleans(spark, folder_with):
    parameters = {
        "text": "5",
        "integer": -5,
        "flag": True,
        "whole": 5.0,
        "list": [],
        "nothing": None,
    }
    result_df = feeds.run_parameters_masked(
        spark,
        folder_with(flow_feed=make_flow_payloads({"r": {"parameters": parameters}})),
    )
    expected = dict.fromkeys(parameters) | {
        "text": "5",
        "integer": "-5",
        "flag": "true",
    }
    assert collect_by_key(result_df, "name", "value_text") == expected


def test_snapshot_selects_entire_latest_row_as_of_cutoff(spark, folder_with):
    rows = [
        flow_answer("r", "InProgress", utc_time("10:00"), start=utc_time("09:00")),
        flow_answer("r", "Failed", utc_time("11:00"), start=utc_time("09:00")),
        flow_answer("r", "Queued", utc_time("11:00")),
        flow_answer("r", "Succeeded", utc_time("11:00:00.001")),
    ]
    result_df = feeds.feed_snapshot(
        spark, folder_with(flow_feed=rows[::-1]), utc_time("11:00")
    )
    assert collect_by_key(result_df, "run_id", "status", "start_time") == {
        "r": ("QUEUED", None)
    }


@pytest.mark.parametrize("platform", [FLOW, JOB])
def test_secrets_are_masked_in_stored_tables(folder_with, store_on, platform):
    secret = {"api_key": "made-up-secret"}
    folder = folder_with(
        flow_registry=[flow_registration()],
        flow_feed=make_flow_payloads({"r": {"status": "Failed", "parameters": secret}}),
        job_feed=make_job_payloads(
            {"r": {"state": make_terminated_state("FAILED"), "job_parameters": secret}}
        ),
    )
    store = store_on(folder)
    ingest.merge_feed(store, platform, utc_time("22:00"))
    for table in ("runs", "failure_log"):
        assert collect_by_key(store.read(table), "run_id", "job_parameters") == {
            "r": '{"api_key":"***MASKED***"}'
        }
