"""Tests for loading tables from exports and external sources."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runwatch import Tables
from runwatch.plans.loading import LoadValidationError, load_exports
from runwatch.sources.exports import write_export
from runwatch.sources.tables import load_table
from tests.support.builders import (
    assert_same_rows,
    utc_time,
    initial,
    collect_rows,
    stored_run,
)

# Synthetic strings that exercise quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "\\",
    '\\"',
    "a,b",
    "\r",
    "\n",
    "a\r\nb",
    "#",
    "007",
    "null",
    "\\N",
    '"\0',
]
TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from("ab ,\"'\\\r\n\t#\0é🚫\ufeff\u2028"), max_size=8
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@example(texts=[*EDGE_CASE_STRINGS, "x" * 70_000])
@given(texts=st.lists(TEXT_STRATEGY, min_size=60, max_size=60))
def test_export_round_trip_preserves_arbitrary_strings(
    folder_with, store_on, tmp_path_factory, texts
):
    timestamps = {
        "start_time": utc_time("10:00:00.123456"),
        "end_time": datetime(1970, 1, 1, tzinfo=UTC),
    }
    history = [
        stored_run(
            text, text, job_id=text, error_message=text, instance=text, **timestamps
        )
        for text in texts
    ]
    store = store_on(folder_with(run_history=[*history, {}]))
    path = str(tmp_path_factory.mktemp("export") / "history")
    write_export(store.read("run_history"), path)
    for _ in range(2):
        load_exports(store, {"run_history": path})
    assert_same_rows(
        collect_rows(store.read("run_history")),
        collect_rows(initial(store, "run_history")),
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumnRenamed("status", "state"),
        lambda df: df.drop("schedule"),
        lambda df: df.withColumn("extra", F.lit("x")),
        lambda df: df.withColumn("start_time", F.lit("yesterday-ish")),
        lambda df: df.withColumn("run_id", F.lit("same")),
        lambda df: df.replace("a", None, "run_id"),
    ],
    ids=[
        "renamed column",
        "missing column",
        "extra column",
        "bad value",
        "repeated id",
        "missing id",
    ],
)
def test_invalid_export_aborts_entire_load(folder_with, store_on, tmp_path, spoil):
    store = store_on(
        folder_with(runs=[stored_run("a", "SUCCESS"), stored_run("b", "SUCCESS")])
    )
    exports = {table: str(tmp_path / table) for table in ("runs", "run_history")}
    write_export(spoil(store.read("runs")), exports["runs"])
    write_export(store.read("run_history"), exports["run_history"])
    with pytest.raises(LoadValidationError):
        load_exports(store, exports)
    assert store.version == 0


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_load_table_applies_renames_and_drops_undeclared_columns(
    spark, tangled, tmp_path, fmt
):
    registry_df = Tables(spark, tangled).read("flow_registry")
    path = str(tmp_path / "registry")
    # The credential is a dummy test value.
    source_df = (
        registry_df.drop("request_id")
        .withColumnRenamed("pipeline_name", "Name")
        .withColumn("Key", F.lit("made-up"))
    )
    source_df.write.format(fmt).save(path)
    loaded_df = load_table(
        spark, "flow_registry", path, fmt, renames={"Name": "pipeline_name"}
    )
    assert_same_rows(collect_rows(loaded_df), collect_rows(registry_df))
