"""Tests for local times, durations and flags in reports, and for report publishing."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from runwatch import Rules, StateStore, Tables
from runwatch.plans.maintenance import refresh_dashboard
from runwatch.plans.views import Views
from runwatch.queries import dashboard
from tests.support.builders import (
    TODAY,
    YESTERDAY,
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_registration,
    collect_rows,
    stored_run,
)


def make_successful_run(run_id: str, minutes: int, **fields) -> dict:
    start = utc_time("01:00")
    return stored_run(
        run_id,
        "SUCCESS",
        start_time=start,
        end_time=start + timedelta(minutes=minutes),
        **fields,
    )


def test_long_running_flag_is_set_one_minute_past_each_tier_threshold(
    spark, folder_with
):
    min_flagged_minutes = {0: 1, 60: 91, 119: 179, 120: 157, 240: 313, 241: 278}
    registry = [
        flow_registration(str(estimate), estimated_duration=estimate)
        for estimate in (*min_flagged_minutes, None, 2**31 - 1)
    ]
    runs = [
        make_successful_run(f"N{estimate}", 10_000, job_id=str(estimate))
        for estimate in (None, 2**31 - 1)
    ]
    for estimate, minutes in min_flagged_minutes.items():
        runs += [
            make_successful_run(
                f"{flag}{estimate}", minutes - (flag == "N"), job_id=str(estimate)
            )
            for flag in "YN"
        ]
    report_df = dashboard.run_report(
        spark, folder_with(flow_registry=registry, runs=runs)
    )
    assert collect_by_key(report_df, "run_id", "long_running_flag") == {
        run["run_id"]: run["run_id"][0] for run in runs
    }


def test_durations_count_minute_boundaries_and_use_current_time_only_for_active_runs(
    spark, folder_with
):
    runs = [
        stored_run(
            "crossed",
            "SUCCESS",
            start_time=utc_time("10:00:59"),
            end_time=utc_time("10:01"),
        ),
        stored_run(
            "within",
            "SUCCESS",
            start_time=utc_time("10:00"),
            end_time=utc_time("10:00:59"),
        ),
        stored_run(
            "backwards",
            "SUCCESS",
            start_time=utc_time("10:00"),
            end_time=utc_time("09:58:30"),
        ),
        stored_run(
            "open",
            "inprogress",
            start_time=utc_time("21:00"),
            end_time=utc_time("21:01"),
        ),
    ]
    history = [
        stored_run("archived", "RUNNING", start_time=utc_time("21:00")),
        stored_run("old", None, as_of_date=date(2025, 3, 10)),
    ]
    report_df = dashboard.run_report(spark, folder_with(runs=runs, run_history=history))
    expected = {
        "crossed": 1,
        "within": 0,
        "backwards": -2,
        "open": 60,
        "archived": None,
    }
    assert collect_by_key(report_df, "run_id", "duration_minutes") == expected


def test_local_day_starts_at_1830_utc_regardless_of_session_timezone(
    spark, folder_with, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    runs = [
        stored_run("before", None, start_time=utc_time("18:29:59"), schedule=" 22:00"),
        stored_run("after", None, start_time=utc_time("18:30"), schedule="nightly"),
    ]
    report_df = dashboard.run_report(spark, folder_with(runs=runs))
    expected = {"before": (TODAY, "03:30:00"), "after": (date(2025, 3, 19), None)}
    assert (
        collect_by_key(report_df, "run_id", "report_date", "schedule_local") == expected
    )


def test_logged_failure_with_null_or_epoch_end_time_has_duration_minus_one(
    spark, folder_with
):
    end_times = {
        "none": None,
        "epoch": datetime(1970, 1, 1, 23, tzinfo=UTC),
        "real": utc_time("10:07"),
    }
    failure_log = [
        stored_run(run_id, None, start_time=utc_time("10:00"), end_time=end)
        for run_id, end in end_times.items()
    ]
    report_df = dashboard.failure_report(
        spark,
        folder_with(
            failure_log=failure_log, run_history=[stored_run("archived", "Failed")]
        ),
    )
    assert collect_by_key(report_df, "run_id", "duration_minutes") == {
        "none": -1,
        "epoch": -1,
        "real": 7,
        "archived": None,
    }


def test_job_counts_as_started_if_it_ran_today_or_late_yesterday(spark, folder_with):
    start_times = ("18:29", "18:30")
    runs = [
        stored_run(
            start, None, job_id=start, as_of_date=YESTERDAY, start_time=utc_time(start)
        )
        for start in start_times
    ]
    report_df = dashboard.job_report(
        spark,
        folder_with(
            flow_registry=[flow_registration("18:29"), flow_registration(" 18:30 ")],
            runs=runs,
        ),
    )
    assert collect_by_key(report_df, "job_id", "not_started_flag") == {
        "18:29": "Y",
        "18:30": "N",
    }


def test_job_id_in_two_instances_duplicates_runs_unless_joined_on_instance(
    spark, folder_with
):
    folder = folder_with(
        flow_registry=[flow_registration(), flow_registration(data_factory="other")],
        runs=[make_successful_run("r", 5)],
    )
    assert dashboard.run_report(spark, folder).count() == 2
    assert dashboard.run_report_by_instance(spark, folder).count() == 1


def test_unset_detail_filter_keeps_null_values(spark, folder_with):
    runs = [
        make_successful_run("owned", 5),
        stored_run("stray", None, job_id="unregistered"),
    ]
    folder = folder_with(
        flow_registry=[flow_registration(data_product="Fleet")], runs=runs
    )
    unset_filters = {"platforms": None, "statuses": None}
    unfiltered_df = dashboard.run_details(spark, folder, **unset_filters)
    assert collect_by_key(unfiltered_df, "run_id", "data_product") == {
        "owned": "Fleet",
        "stray": None,
    }
    assert (
        dashboard.run_details(
            spark, folder, products=["Fleet"], **unset_filters
        ).count()
        == 1
    )


def test_rules_can_be_overridden(spark, folder_with):
    folder = folder_with(
        flow_registry=[flow_registration(estimated_duration=10)],
        runs=[make_successful_run("r", 11, schedule="1:00")],
    )
    Path(folder, "rules.json").write_text(
        '{"local_offset_minutes": -120, "long_running_tiers": [[null, 100]]}'
    )
    report_df = dashboard.run_report(spark, folder)
    actual = collect_by_key(
        report_df, "run_id", "report_date", "schedule_local", "long_running_flag"
    )
    assert actual == {"r": (YESTERDAY, "23:00:00", "Y")}
    with pytest.raises(ValueError, match="local_ofset"):
        Rules.from_json('{"local_ofset": 60}')


def test_interrupted_refresh_leaves_previous_snapshot_readable(
    spark, tangled, tmp_path, stopped_at_commit
):
    tables = Tables(spark, tangled)
    next_refresh_time = utc_time("22:00", day=25)
    initial_rows = collect_rows(
        refresh_dashboard(tables, tmp_path, utc_time("22:00")).read("run_report")
    )
    with stopped_at_commit():
        refresh_dashboard(tables, tmp_path, next_refresh_time)
    assert_same_rows(
        collect_rows(StateStore(spark, tmp_path).read("run_report")), initial_rows
    )
    refresh_dashboard(tables, tmp_path, next_refresh_time)
    assert_same_rows(
        collect_rows(StateStore(spark, tmp_path).read("run_report")),
        collect_rows(Views(tables).run_report(next_refresh_time)),
    )
