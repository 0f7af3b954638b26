"""Edge case tests for slot windows, worklists and slot matching."""

from __future__ import annotations

import pytest

from runwatch.queries import schedule
from tests.support.builders import (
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


def test_schedule_is_split_into_valid_and_invalid_slots(spark, folder_with):
    registry = [
        flow_registration(schedule="9:5, 22:00:30,,daily,24:00,1:60,٩:٠٠,9:00\n"),
        flow_registration("unscheduled"),
    ]
    slots_df = schedule.schedule_slots(
        spark, folder_with(flow_registry=registry), utc_time("12:00")
    )
    expected_anchors = {0: utc_time("09:05"), 1: utc_time("22:00:30", day=17)}
    assert (
        collect_by_key(slots_df, "position", "anchor")
        == dict.fromkeys(range(8)) | expected_anchors
    )


@pytest.mark.parametrize(
    ("now", "due"),
    [
        (utc_time("08:59:59"), set()),
        (utc_time("09:00"), {"flow"}),
        (utc_time("12:00"), {"flow"}),
        (utc_time("12:00:00.001"), set()),
        (utc_time("23:44"), set()),
        (utc_time("23:59"), {"job"}),
        (utc_time("00:15", day=19), {"job"}),
        (utc_time("00:16", day=19), set()),
    ],
)
def test_slot_window_has_inclusive_bounds_and_crosses_midnight(
    spark, folder_with, now, due
):
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00")],
        job_registry=[job_registration(schedule="23:45")],
    )
    assert {
        row["platform"]
        for row in collect_rows(schedule.unlogged_slots(spark, folder, now))
    } == due


def test_slot_logged_yesterday_is_due_again_after_midnight(spark, folder_with):
    folder = folder_with(
        flow_registry=[flow_registration(schedule="22:00")],
        runs=[stored_run("r", "SUCCESS", schedule=" 22:00")],
    )
    assert schedule.flow_worklist(spark, folder, utc_time("23:59")).isEmpty()
    after_midnight_df = schedule.flow_worklist(spark, folder, utc_time("00:30", day=19))
    assert collect_by_key(after_midnight_df, "run_id", "status") == {"0": "NOT STARTED"}


def test_active_runs_carry_over_from_previous_evening(spark, folder_with):
    runs = [
        stored_run(
            start, "running", as_of_date=YESTERDAY, start_time=utc_time(start, 17)
        )
        for start in ("17:59", "18:00")
    ]
    folder = folder_with(
        flow_registry=[flow_registration()],
        runs=[*runs, stored_run("no start", "QUEUED", as_of_date=YESTERDAY)],
    )
    assert collect_by_key(
        schedule.flow_worklist(spark, folder), "run_id", "status"
    ) == {"18:00": "running"}


def test_flow_slot_matches_most_recently_updated_run_started_within_window(
    spark, folder_with
):
    runs = [
        ("early", "08:59", "09:50"),
        ("match", "09:00", "09:40"),
        ("older", "09:10", "09:20"),
        ("ahead", "09:10", "10:01"),
    ]
    feed = [
        flow_answer(
            run_id,
            "Queued",
            utc_time("09:55"),
            utc_time(start),
            updated=utc_time(updated),
        )
        for run_id, start, updated in runs
    ]
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00,09:05,09:30")], flow_feed=feed
    )
    matches_df = schedule.flow_slot_matches(spark, folder, utc_time("10:00"))
    assert collect_by_key(matches_df, "schedule", "run_id") == {
        "09:00": "match",
        "09:05": "older",
    }


@pytest.mark.parametrize(
    ("starts", "matched"),
    [
        ([utc_time("09:00")], []),
        ([None], ["0"]),
        ([None, utc_time("09:00")], []),
        ([utc_time("14:00")] * 2, ["1"]),
    ],
)
def test_job_slot_considers_only_latest_run(spark, folder_with, starts, matched):
    feed = [
        job_answer(run_id, None, utc_time("14:05"), start)
        for run_id, start in enumerate(starts)
    ]
    folder = folder_with(
        job_registry=[job_registration(schedule="14:00")], job_feed=feed
    )
    assert [
        row["run_id"]
        for row in collect_rows(
            schedule.job_slot_matches(spark, folder, utc_time("14:10"))
        )
    ] == matched
