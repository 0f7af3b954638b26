"""Catch-up and streaming ticks produce the same tables as running each tick on schedule."""

from __future__ import annotations
from pathlib import Path

import pytest

from runwatch import JOB
from runwatch.plans.catch_up import catch_up
from runwatch.plans.monitor import run_cycle, run_tick
from runwatch.plans.recheck import run_recheck
from runwatch.plans.timetable import get_pending_ticks
from runwatch.streaming.live_monitor import stream_live_monitor
from tests.support.builders import (
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_registration,
    job_answer,
    stored_run,
)
from tests.support.tangle import RandomDataset

FIRST = utc_time("23:45")
LAST = utc_time("00:15", day=19)


def generate_midnight_tables(seed: int, shared_ids: bool) -> dict[str, list[dict]]:
    return RandomDataset(
        seed, end=utc_time("00:20", day=19), shared_ids=shared_ids
    ).tables()


def test_timer_jitter_does_not_skip_cycles(folder_with, store_on):
    store = store_on(folder_with())
    for trigger_time in ("09:00:00.7", "09:06:10", "09:09:55"):
        run_cycle(store, JOB, utc_time(trigger_time))
    assert store.version == 3


def test_repaired_run_is_logged_again_when_it_fails_in_later_slot(
    folder_with, store_on
):
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00,10:05")],
        runs=[
            stored_run("r1", "FAILURE", end_time=utc_time("09:10"), schedule="09:00")
        ],
        failure_log=[stored_run("r1", None, error_message="first")],
        flow_feed=[
            flow_answer(
                "r2",
                "Succeeded",
                utc_time("09:50"),
                utc_time("09:30"),
                utc_time("09:40"),
            ),
            flow_answer(
                "r1",
                "Failed",
                utc_time("10:08"),
                utc_time("10:06"),
                utc_time("10:07"),
                message="second",
            ),
        ],
    )
    store = store_on(folder)
    catch_up(store, utc_time("10:00"), utc_time("10:10"))
    assert collect_by_key(store.read("runs"), "run_id", "schedule") == {
        "r2": "09:00",
        "r1": "10:05",
    }
    assert collect_by_key(store.read("failure_log"), "run_id", "error_message") == {
        "r1": "second"
    }


def test_live_monitor_does_not_block_on_idle_feed(folder_with, store_on):
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00")],
        job_registry=[job_registration()],
        flow_feed=[
            flow_answer(
                "r1", "Failed", utc_time("09:04"), utc_time("09:01"), utc_time("09:03")
            ),
            flow_answer("other", "Queued", utc_time("09:16"), pipeline_name="other"),
        ],
        job_feed=[job_answer(1, "SUCCESS", utc_time("06:00"))],
    )
    store = store_on(folder)
    stream_live_monitor(store, utc_time("09:05")).awaitTermination()
    cycle_times = collect_by_key(store.read("outbox"), "channel", "cycle_time")
    assert cycle_times == {
        "incident": utc_time("09:05"),
        "flow_alert": utc_time("09:05"),
    }
