"""Tests that catalog views match the reports after every commit and never expose uncommitted changes."""

from __future__ import annotations

from runwatch import FLOW, StateStore
from runwatch.plans.maintenance import archive_old_runs
from runwatch.plans.monitor import run_cycle
from runwatch.plans.serving import serve_dashboard
from runwatch.plans.views import Views
from runwatch.queries.common import AS_OF
from tests.support.builders import assert_same_rows, collect_rows


def test_views_reflect_commits_and_ignore_interrupted_writes(
    spark, tangled, store_on, stopped_at_commit
):
    def assert_views_are_current() -> None:
        store.refresh()
        for name in ("job_report", "run_report", "failure_report"):
            view_df = spark.sql(f"SELECT * FROM wall.{name}")
            expected_df = getattr(Views(store), name)(AS_OF)
            assert view_df.dtypes == expected_df.dtypes
            assert_same_rows(collect_rows(view_df), collect_rows(expected_df))
        assert_same_rows(
            collect_rows(spark.table("wall.status_dim")),
            collect_rows(store.read("status_dim")),
        )

    store = store_on(tangled)
    serve_dashboard(store, "wall", AS_OF)
    with stopped_at_commit():
        run_cycle(store, FLOW, AS_OF)
    assert_views_are_current()
    run_cycle(StateStore(spark, store.root), FLOW, AS_OF)
    archive_old_runs(StateStore(spark, store.root), AS_OF)
    assert_views_are_current()
