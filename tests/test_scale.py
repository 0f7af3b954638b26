"""Tests for query plan properties that matter at cluster scale but are not visible in small results."""

from __future__ import annotations

import re
from itertools import accumulate, takewhile
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from runwatch.operators import reliability, reports, schedule
from runwatch.operators.dashboard import status_kpis
from runwatch.operators.keyed import anti_join, lookup, lookup_in_large, split_hot_keys
from runwatch.operators.ordered import compute_descending_ranks, totals_before
from runwatch.operators.registry import unify_registries
from runwatch.operators.stretches import expand_by_ticks
from runwatch.queries.catalog import QUERIES
from runwatch.schemas import TABLES
from runwatch.sources.scratch import scratch_scope
from runwatch.sources.tables import empty_table
from tests.support.builders import (
    assert_same_rows,
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    collect_rows,
    stored_run,
)

# Limit queries that run monitoring cycles to a few ticks.
CYCLE_RANGES = {
    "monitor_catch_up": {"last": utc_time("21:50")},
    "stream_live_monitor": {"first": utc_time("01:40", day=19)},
}
FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_broadcast_subplans(plan: str) -> str:
    """Return the plan lines nested under each BroadcastExchange."""
    lines, subplan_lines = plan.splitlines(), []
    for line_number, line in enumerate(lines, 1):
        if (depth := line.find("BroadcastExchange")) >= 0:
            subplan_lines += takewhile(
                re.compile(f"[ :+-]{{{depth + 1}}}").match, lines[line_number:]
            )
    return "\n".join(subplan_lines)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def generate_rows(
    spark: SparkSession, table: str, num_rows: int, **values: object
) -> DataFrame:
    """Generate rows with a table's schema. Values may reference the row index ``id``; other columns are null."""
    column_types = TABLES[table].types.items()
    return spark.range(num_rows).select(
        *(
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in column_types
        )
    )


@pytest.fixture
def plans_of(spark, data_root, monkeypatch, configure):
    """Return a function that captures the physical plans of a query's result and of every table it writes."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    def capture_plans(name: str, folder: str | None = None) -> list[str]:
        cycle_range = CYCLE_RANGES.get(name, {})
        with scratch_scope(spark):
            return [
                get_physical_plan(
                    QUERIES[name](
                        spark, folder or str(data_root / "sf0.001"), **cycle_range
                    )
                ),
                *plans,
            ]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return capture_plans


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Disable AQE partition coalescing and return a DataFrame where a third of the rows share one key and time."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    event_time = F.when(key == -1, 0).otherwise(-F.col("id"))
    return spark.range(60_000).select(
        key.alias("key"), F.col("id").alias("run_id"), event_time.alias("at")
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_cross_joins_python_udfs_global_sorts_and_repeated_feed_scans(
    plans_of, name
):
    plans = "\n".join(plans_of(name))
    assert not FORBIDDEN_OPERATORS.search(plans)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plans)
    scans = (line for line in plans.splitlines() if "FileScan" in line)
    full_scans = "\n".join(scan for scan in scans if "IsNotNull(poll_id)" not in scan)
    assert all(
        full_scans.count(f"/{feed}.parquet") <= 1 for feed in ("flow_feed", "job_feed")
    )


def test_reports_prune_history_by_date_and_column(plans_of):
    (scan,) = (
        line
        for line in plans_of("run_report")[0].splitlines()
        if "run_history.parquet" in line
    )
    assert "GreaterThanOrEqual(as_of_date,2025-03-11)" in scan
    assert "error_message" not in scan


def test_status_kpis_push_down_local_day_filter_to_history_scan(plans_of):
    (scan,) = (
        line
        for line in plans_of("status_kpis")[0].splitlines()
        if "run_history.parquet" in line
    )
    assert "GreaterThanOrEqual(start_time" in scan and "LessThan(start_time" in scan


def test_unlogged_slots_pushes_down_run_date_filter(plans_of):
    assert "EqualTo(as_of_date,2025-03-18)" in plans_of("unlogged_slots")[0]


def test_latest_runs_applies_window_group_limit_before_shuffle(plans_of):
    (plan,) = plans_of("latest_runs")
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("LessThanOrEqual(observed_at") == plan.count("parseJson") == 2


def test_running_total_distributes_hot_key_across_partitions(skewed):
    totals_df = totals_before(
        skewed, ["key"], ["at", "run_id"], {"total": (F.sum, F.col("run_id"))}
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed_df = skewed.withColumn("total", F.sum("run_id").over(preceding_window))
    assert get_max_partition_share(windowed_df) > 0.33
    assert get_max_partition_share(totals_df) < 0.08
    assert totals_df.subtract(windowed_df).isEmpty()


def test_remaining_keys_partition_evenly_after_splitting_hot_keys(skewed):
    df = skewed.withColumn("key", F.expr("IF(run_id % 3 = 1, NULL, key)"))
    hot_df, remaining_df = split_hot_keys(df, ["key"])
    assert hot_df.select("key").distinct().count() == 32
    assert get_max_partition_share(remaining_df.repartition("key")) < 0.08
    assert (
        hot_df.count() + remaining_df.count() == 60_000
        and df.subtract(hot_df.union(remaining_df)).isEmpty()
    )


def test_runs_outside_streaks_are_filtered_before_row_numbering(spark, monkeypatch):
    input_counts = []

    def totals_before_spy(df, *args):
        input_counts.append(df.count())
        return totals_before(df, *args)

    monkeypatch.setattr(reliability, "totals_before", totals_before_spy)
    status = F.when((F.col("id") % 50).isin(3, 20, 21), "FAILURE").otherwise("SUCCESS")
    key_fields = {
        "instance": "fac",
        "job_id": F.expr("id DIV 50"),
        "run_id": F.col("id"),
    }
    runs_df = generate_rows(
        spark, "runs", 10_000, **key_fields, status=status, start_time=F.col("id")
    )
    assert (
        reliability.failure_streaks(runs_df).select("run_count", "ongoing").collect()
        == [(2, False)] * 200
    )
    assert 0 < sum(input_counts) < 1000


def test_lookup_distributes_hot_key_and_supports_aqe_skew_join(skewed, configure):
    lookup_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed, lookup_df, ["key"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_max_partition_share(lookup(skewed, lookup_df, ["key"])) < 0.12

    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    unsalted_df = lookup(skewed, lookup_df, ["key"], spread_by=["key"])
    assert len(unsalted_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(unsalted_df)


@pytest.mark.parametrize("join", [lookup, lookup_in_large])
def test_salted_replicas_are_not_broadcast_when_lookup_table_is_small_at_runtime(
    spark, skewed, join
):
    lookup_df = (
        spark.range(2_000_000).groupBy((F.col("id") % 1000).alias("key")).count()
    )
    joined_df = join(skewed, lookup_df, ["key"])
    assert sum(row["count"] == 2000 for row in joined_df.collect()) == 40_000
    assert not re.search(r"BroadcastHashJoin .*_salt#", get_physical_plan(joined_df))


def test_status_kpis_do_not_broadcast_large_job_registry(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    now = utc_time("22:00")
    registry_df = generate_rows(
        spark,
        "job_registry",
        5000,
        job_id=F.col("id"),
        job_type="job",
        data_product="Sales",
    )
    job_id = F.when(F.col("id") < 20_000, F.col("id") % 100).otherwise(0)
    time_fields = {"start_time": utc_time("21:00"), "as_of_date": now.date()}
    runs_df = generate_rows(
        spark,
        "runs",
        30_000,
        run_id=F.col("id"),
        job_id=job_id,
        status="SUCCESS",
        **time_fields,
    )
    timed_runs_df = reports.timed_runs(runs_df, empty_table(spark, "run_history"), now)
    kpis_df = status_kpis(
        timed_runs_df,
        reports.job_report(unify_registries({"job": registry_df}), runs_df, now),
        now,
    )
    assert kpis_df.collect() == [("job", "Sales", 0, 30_000, 0, 4900)]
    assert not re.search(r"BroadcastHashJoin .*job_id#", get_physical_plan(kpis_df))


def test_large_table_lookup_distributes_hot_and_null_keys(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = skewed.withColumn("key", F.expr("IF(run_id % 3 = 1, NULL, key)"))
    lookup_df = skewed.groupBy("key").count()
    joined_df = lookup_in_large(df, lookup_df, ["key"])
    assert get_max_partition_share(joined_df) < 0.12
    assert (
        joined_df.count() == 60_000
        and joined_df.subtract(df.join(lookup_df, "key", "left")).isEmpty()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_unsalted_lookup_distributes_hot_and_null_keys(skewed, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = skewed.withColumn("key", F.expr("IF(run_id % 3 = 1, NULL, key)")).repartition(
        32, "run_id"
    )
    counts_df = df.where("key IS NULL OR key % 2 != 0").groupBy("key").count()
    lookup_df = counts_df.union(counts_df)
    joined_df = lookup(df, lookup_df, ["key"], how, salted=False)
    assert get_max_partition_share(joined_df) < 0.12
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )


def test_registration_updates_are_joined_once_without_salting(plans_of, as_if_large):
    plans = "\n".join(plans_of("update_registrations"))
    assert "_salt" not in plans
    assert len(re.findall(r"SortMergeJoin .*LeftOuter", plans)) == 1


def test_anti_join_prefilters_large_table_before_shuffle(spark):
    unmatched_df = anti_join(spark.range(-2, 2), spark.range(5_000_000), ["id"])
    assert re.search(
        r"Exchange hashpartitioning[\s\S]*BroadcastHashJoin .*LeftSemi",
        get_physical_plan(unmatched_df),
    )
    assert sorted(row["id"] for row in unmatched_df.collect()) == [-2, -1]


def test_slots_expanded_by_tick_are_not_broadcast_to_filter_large_runs_table(spark):
    ticks = [utc_time("21:00"), utc_time("21:01"), utc_time("21:02")]
    registry_fields = {
        "workspace_id": "ws",
        "job_type": "job",
        "is_tracking": "Y",
        "schedule": "09:00,21:00",
    }
    registry_df = unify_registries(
        {
            "job": generate_rows(
                spark, "job_registry", 100, job_id=F.col("id"), **registry_fields
            )
        }
    )
    run_fields = {"instance": "ws", "schedule": " 21:00", "as_of_date": ticks[0].date()}
    runs_df = generate_rows(
        spark, "runs", 500_000, run_id=F.col("id"), job_id=F.col("id") * 2, **run_fields
    )
    due_df = schedule.due_slots(
        expand_by_ticks(schedule.explode_schedule_slots(registry_df), ticks),
        F.col("tick"),
    )
    unlogged_df = schedule.unlogged_slots(due_df, runs_df)
    assert "[tick#" not in extract_broadcast_subplans(get_physical_plan(unlogged_df))
    assert sorted(int(row["job_id"]) for row in unlogged_df.collect()) == sorted(
        [*range(1, 100, 2)] * 3
    )


def test_live_monitor_does_not_broadcast_states_when_joining_details(
    plans_of, folder_with
):
    failed_response = flow_answer(
        "a",
        "Failed",
        utc_time("01:40", day=19),
        utc_time("01:36", day=19),
        utc_time("01:39", day=19),
    )
    plans = plans_of(
        "stream_live_monitor",
        folder_with(
            flow_registry=[flow_registration(schedule="01:35")],
            flow_feed=[failed_response],
        ),
    )
    assert set(re.findall(r"(\w+Join) .*poll_id#.*, Inner", "\n".join(plans))) == {
        "SortMergeJoin"
    }


def test_catch_up_does_not_broadcast_failures_expanded_by_recheck_tick(
    plans_of, folder_with
):
    failed_run = stored_run(
        "a", "FAILURE", start_time=utc_time("20:00"), end_time=utc_time("20:10")
    )
    rerun_response = flow_answer(
        "b", "Succeeded", utc_time("21:00"), utc_time("20:30"), utc_time("20:40")
    )
    folder = folder_with(
        flow_registry=[flow_registration()],
        runs=[failed_run],
        flow_feed=[rerun_response],
    )
    plans = "\n".join(plans_of("monitor_catch_up", folder))
    assert "[tick#" in plans
    assert "[tick#" not in extract_broadcast_subplans(plans)


def test_descending_ranks_match_global_sort_order(spark):
    rng = Random(3)
    values = [
        rng.getrandbits(rng.choice([3, 17, 40, 63])) * rng.choice([1, -1])
        for _ in range(300)
    ]
    values += [-(2**63), 2**63 - 1]
    distinct_values = sorted(set(values), reverse=True)
    expected = dict(
        zip(distinct_values, accumulate(map(values.count, distinct_values), initial=1))
    )
    ranks_df = compute_descending_ranks(
        spark.createDataFrame(values, "bigint"), "value"
    )
    assert collect_by_key(ranks_df, "value", "rank") == expected
