"""Tests for matching failed runs to successful reruns."""

from __future__ import annotations
from random import Random

import pytest

from runwatch import FLOW, JOB
from runwatch.plans.recheck import run_recheck
from runwatch.queries import audits, recovery
from runwatch.queries.common import AS_OF
from tests.support.builders import (
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_registration,
    job_answer,
    stored_run,
)

RECOVERY_MATCHERS = {
    FLOW: recovery.flow_recovery_matches,
    JOB: recovery.job_recovery_matches,
}


def make_failed_job_run(run_id: str, **fields) -> dict:
    return stored_run(run_id, "FAILURE", **{"job_id": "7", "instance": "ws"} | fields)


def test_flows_match_earliest_rerun_and_jobs_match_latest(spark, folder_with):
    failure_ends = ("10:00", "11:00", "11:30")
    rerun_starts = ("12:00", "13:00")
    folder = folder_with(
        flow_registry=[flow_registration()],
        job_registry=[job_registration()],
        runs=[
            stored_run(f"f{end}", "FAILURE", end_time=utc_time(end))
            for end in failure_ends
        ]
        + [
            make_failed_job_run(f"j{end}", end_time=utc_time(end))
            for end in failure_ends
        ],
        flow_feed=[
            flow_answer(start, "Succeeded", utc_time("14:00"), utc_time(start))
            for start in rerun_starts
        ],
        job_feed=[
            job_answer(start, "SUCCESS", utc_time("14:00"), utc_time(start))
            for start in rerun_starts
        ],
    )
    matches = {
        platform: collect_by_key(query(spark, folder), "run_id", "rerun_id")
        for platform, query in RECOVERY_MATCHERS.items()
    }
    assert matches[FLOW] == {"f10:00": "12:00", "f11:00": "13:00", "f11:30": None}
    assert matches[JOB] == {"j10:00": "13:00", "j11:00": "12:00", "j11:30": None}
    # Both platforms matched the same rerun IDs, but run_id must be unique in the runs table.
    instance_by_run_id = collect_by_key(
        recovery.recovery_cycle(spark, folder), "run_id", "instance"
    )
    assert instance_by_run_id == {"12:00": "fac", "13:00": "fac", "f11:30": "fac"} | {
        f"j{end}": "ws" for end in failure_ends
    }


@pytest.mark.parametrize(("newer_runs", "rerun_id"), [(9, "fix"), (10, None)])
def test_job_rerun_must_be_among_ten_latest_runs(
    spark, folder_with, newer_runs, rerun_id
):
    feed = [
        job_answer(run_id, "CANCELED", utc_time("14:00"), utc_time("13:00"))
        for run_id in range(newer_runs)
    ]
    folder = folder_with(
        job_registry=[job_registration()],
        runs=[make_failed_job_run("failed", start_time=utc_time("10:00"))],
        job_feed=[
            *feed,
            job_answer("fix", "SUCCESS", utc_time("14:00"), utc_time("10:00")),
        ],
    )
    assert collect_by_key(
        recovery.job_recovery_matches(spark, folder), "run_id", "rerun_id"
    ) == {"failed": rerun_id}


def test_repaired_failure_is_not_reported_as_unrecorded(spark, folder_with, store_on):
    feed = [
        flow_answer(run_id, "Failed", utc_time("09:30"), utc_time("09:00"))
        for run_id in ("recorded", "missed")
    ]
    feed.append(flow_answer("fix", "Succeeded", utc_time("11:00"), utc_time("10:00")))
    runs = [stored_run("recorded", "FAILURE", end_time=utc_time("09:20"))]
    store = store_on(
        folder_with(flow_registry=[flow_registration()], runs=runs, flow_feed=feed)
    )
    assert run_recheck(store, AS_OF)[FLOW] == 1
    assert list(
        collect_by_key(
            audits.unrecorded_failures(spark, store.root), "run_id", "job_id"
        )
    ) == ["missed"]
