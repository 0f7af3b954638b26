"""Tests for state store commits, partitions and intermediate tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from runwatch import StateStore
from runwatch.plans import maintenance
from runwatch.plans.views import Views
from runwatch.sources import files
from runwatch.sources.scratch import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from runwatch.sources.store import append, delete, replace, upsert
from tests.support.builders import (
    TODAY,
    YESTERDAY,
    utc_time,
    initial,
    collect_rows,
    stored_run,
)


@pytest.fixture
def store(folder_with, store_on):
    dates_by_run_id = {"a": YESTERDAY, "b": TODAY, None: None}
    failure_log = [
        stored_run(run_id, None, error_code="old", as_of_date=dates_by_run_id[run_id])
        for run_id in ("a", "a", "b", None)
    ]
    return store_on(folder_with(failure_log=failure_log, alert_log=[{"run_id": "a"}]))


def codes(store) -> list[tuple]:
    return sorted(
        (row["run_id"] or "", row["error_code"])
        for row in collect_rows(store.read("failure_log"))
    )


def make_failure_log_entries(store, run_id: str, error_code: str):
    return (
        initial(store, "failure_log")
        .filter(F.col("run_id") == run_id)
        .withColumn("error_code", F.lit(error_code))
    )


def list_partition_files(store, table: str, day: date | str = "") -> set[str]:
    return {path for path in store.read(table).inputFiles() if f"={day}" in path}


def test_last_write_per_key_wins_and_readers_have_snapshot_isolation(spark, store):
    store.commit(
        "one", [delete("failure_log", make_failure_log_entries(store, "a", "any"))]
    )
    store.commit(
        "two", [upsert("failure_log", make_failure_log_entries(store, "b", "new"))]
    )
    reader = StateStore(spark, store.root)
    store.commit(
        "three",
        [
            upsert(
                "failure_log",
                make_failure_log_entries(store, "a", "back"),
                deleted=make_failure_log_entries(store, "b", "any"),
            )
        ],
    )
    assert codes(StateStore(spark, store.folder)) == [
        ("", "old"),
        ("a", "old"),
        ("a", "old"),
        ("b", "old"),
    ]
    assert codes(reader) == [("", "old"), ("b", "new")]
    assert codes(StateStore(spark, store.root)) == [
        ("", "old"),
        ("a", "back"),
        ("a", "back"),
    ]


def test_upsert_rewrites_only_affected_partitions_and_none_when_empty(store):
    store.commit(
        "one", [upsert("failure_log", make_failure_log_entries(store, "b", "1"))]
    )
    files_before = list_partition_files(store, "failure_log")
    store.commit(
        "empty", [upsert("failure_log", make_failure_log_entries(store, "nobody", "1"))]
    )
    assert list_partition_files(store, "failure_log") == files_before
    store.commit(
        "two", [upsert("failure_log", make_failure_log_entries(store, "b", "2"))]
    )
    assert (
        list_partition_files(store, "failure_log") - files_before
        == list_partition_files(store, "failure_log", TODAY)
        != set()
    )
    assert store.read("failure_log", [YESTERDAY]).count() == 2


def test_compaction_merges_only_partitions_with_multiple_folders(store):
    store.commit("whole", [replace("failure_log", store.read("failure_log"))])
    for i in range(4):
        store.commit(
            "step",
            [append("failure_log", make_failure_log_entries(store, "b", str(i)))],
        )
    codes_before = codes(store)
    yesterday_files = list_partition_files(store, "failure_log", YESTERDAY)
    store.compact("failure_log")
    assert (codes(store), list_partition_files(store, "failure_log", YESTERDAY)) == (
        codes_before,
        yesterday_files,
    )
    assert len(list_partition_files(store, "failure_log", TODAY)) == 1


def test_daily_archiving_preserves_old_partitions_and_reports_prune_them(
    folder_with, store_on, configure
):
    store = store_on(
        folder_with(
            runs=[
                stored_run(str(day), None, as_of_date=date(2025, 3, day))
                for day in range(1, 30)
            ]
        )
    )
    history_files = set()
    for day in range(2, 32):
        maintenance.archive_old_runs(store, utc_time("01:00", day))
        assert history_files <= (
            history_files := list_partition_files(store, "run_history")
        )
    assert len(history_files) == store.read("run_history").count() == 29
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = (
        Views(store)
        .run_report(utc_time("12:00", 31))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"PartitionFilters: \[[^]]*as_of_date#\d+ >= 2025-03-24", plan)


def test_failed_write_commits_nothing(store):
    failing_df = store.read("alert_log").withColumn(
        "run_id", F.raise_error(F.lit("disk on fire")).cast("string")
    )
    with pytest.raises(Exception, match="disk on fire"):
        store.commit(
            "both",
            [
                replace("failure_log", make_failure_log_entries(store, "b", "new")),
                append("alert_log", failing_df),
            ],
        )
    store.refresh()
    assert store.version == 0


def test_writer_with_stale_snapshot_cannot_commit(spark, store):
    concurrent_store = StateStore(spark, store.root, store.folder)
    stale_df = concurrent_store.read("failure_log").withColumn(
        "workspace_id", F.col("instance")
    )
    store.commit(
        "first",
        [delete("failure_log", make_failure_log_entries(store, "a", "any"))],
        {"job": 1},
    )
    with pytest.raises(FileExistsError, match="Another writer"):
        concurrent_store.commit("second", [append("alert_log", stale_df)], {"job": 2})
    assert StateStore(spark, store.root).progress("job") == 1


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(4) as pool:
        for path in (f"{tmp_path}/{i}" for i in range(40)):
            futures = {
                text: pool.submit(files.publish_text, spark, path, text)
                for text in "abcd"
            }
            successful_writes = [
                text for text, future in futures.items() if not future.exception()
            ]
            assert successful_writes == [files.read_published_text(spark, path)]


def test_folders_in_use_excludes_replaced_data(store):
    for label, operation in (
        ("dropped", replace),
        ("current", replace),
        ("added", append),
    ):
        store.commit(label, [operation("alert_log", store.read("alert_log"))])
    assert {Path(folder).parent.stem for folder in store.folders_in_use()} == {
        "commit=current",
        "commit=added",
    }


def test_commit_rejects_schema_mismatch(store):
    with pytest.raises(ValueError, match="error_code"):
        store.commit(
            "wrong",
            [
                replace(
                    "failure_log",
                    store.read("failure_log").withColumn("error_code", F.lit(1)),
                )
            ],
        )


def test_store_initialized_from_another_does_not_modify_source(store, store_on):
    store.commit(
        "one", [delete("failure_log", make_failure_log_entries(store, "a", "any"))]
    )
    derived_store = store_on(store.root)
    derived_store.commit(
        "two", [upsert("failure_log", make_failure_log_entries(store, "b", "new"))]
    )
    store.refresh()
    assert (codes(store), codes(derived_store)) == (
        [("", "old"), ("b", "old")],
        [("", "old"), ("b", "new")],
    )


def test_empty_or_missing_source_folder_raises(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "typo"):
        with pytest.raises(FileNotFoundError):
            StateStore(spark, tmp_path / "store", folder)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_path = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_path = get_first_input_file(materialize(spark.range(1)))
        assert scoped_path.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster(monkeypatch, tmp_path):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, str(tmp_path))
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
