"""Approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from runwatch.queries import analytics
from tests.support.builders import collect_rows, query_reference_rows

SECOND = timedelta(seconds=1)


@pytest.fixture(params=["ordinary", "odd rows"])
def folder(request, data_root, tangled) -> str:
    return str(data_root / "sf0.1") if request.param == "ordinary" else tangled


def assert_percentiles(row: dict, values: list[int], *percentiles: int) -> None:
    values = sorted(values)
    estimates = [row[f"p{percentile}_seconds"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = len(values) / 100 + 1
        assert estimate in values
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_duration_percentiles(spark, folder):
    successful_runs = (
        row
        for row in query_reference_rows(folder, "archived_runs")
        if (row["status"] or "").upper() == "SUCCESS"
    )
    durations_by_group = defaultdict(list)
    for run in {
        (row["instance"], row["run_id"], row["start_time"], row["end_time"])
        for row in successful_runs
    }:
        instance, _, start, end = run
        if None not in run and end >= start:
            for group in (instance, None):
                durations_by_group[group].append((end - start) // SECOND)
    result = collect_rows(analytics.duration_percentiles(spark, folder))
    assert {row["instance"]: row["run_count"] for row in result} == {
        key: len(durations) for key, durations in durations_by_group.items()
    }
    for row in result:
        assert_percentiles(row, durations_by_group[row["instance"]], 50, 95, 99)
