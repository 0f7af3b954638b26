"""Skew-resistant running aggregates, as-of joins and ranks.

A window over the full history of a high-volume job or instance would run in a single task. Instead,
rows are range-partitioned evenly by key and sort order, so a hot key spans many partitions even if
all its rows share a timestamp. Each partition is scanned independently, starting from a seed row that
aggregates the key's earlier partitions. Only these one-row summaries are sorted per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runwatch.operators.keyed import union_all
from runwatch.sources.scratch import materialize

RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def totals_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, or null if there are none.

    Each pass maps output columns to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate, which may reference
    results of earlier passes. All passes share one range partitioning. Rows that tie on ``order_by`` stay in the same
    partition, so it should end with a tiebreaker.
    """
    # Spark resamples range boundaries on every execution, so materialize the result before reusing it.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    for aggregates in passes:
        partitioned = _scan_ranges(partitioned, keys, order_by, aggregates)
    return partitioned.drop("_range")


def with_next_run(
    probes: DataFrame, runs: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Add the struct ``next_run``: the key's first run that starts at or after ``time_column``.

    Ties go to the smaller run ID. To avoid a range join, both sides are unioned and scanned in reverse time order.
    """
    sort_columns = ["start_time", "run_id"]
    run = F.struct(
        *sort_columns,
        *(name for name in runs.columns if name not in (*keys, *sort_columns)),
    )
    timeline = union_all(
        [
            probes.withColumn("_at", F.col(time_column)),
            runs.dropna(subset="start_time").select(
                *keys, F.col("start_time").alias("_at"), run.alias("_run")
            ),
        ]
    )
    is_probe = F.isnull("_run")
    reverse_order = [F.desc("_at"), is_probe, F.hash(*timeline.columns)]
    scanned = totals_before(
        timeline, keys, reverse_order, {"next_run": (F.min, F.col("_run"))}
    )
    return scanned.filter(is_probe).drop("_at", "_run")


def compute_descending_ranks(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a bigint column with its ``rank``: one plus the count of rows with a greater value.

    Each value is split into four 16-bit digits. Any greater value first differs from it at exactly one digit, so
    greater values are counted per digit, using windows of at most 65,536 rows and no global sort.
    """
    digit_keys = ["shift", "prefix"]
    prefixes = (
        rows.groupBy(column)
        .count()
        .withColumn("shift", F.explode(F.lit([0, 16, 32, 48])))
        .withColumn("prefix", F.expr(f"{column} >> shift"))
    )
    higher_digits = F.when(F.col("shift") < 48, F.shiftright("prefix", 16))
    digit_window = Window.partitionBy("shift", higher_digits).orderBy(F.desc("prefix"))
    greater_counts = (
        prefixes.groupBy(*digit_keys)
        .agg(F.sum("count").alias("count"))
        .select(
            *digit_keys,
            (F.sum("count").over(digit_window) - F.col("count")).alias("greater"),
        )
    )
    return (
        prefixes.join(greater_counts, digit_keys)
        .groupBy(column)
        .agg((F.sum("greater") + 1).alias("rank"))
    )


def _scan_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    partition_keys = [*keys, "_range"]
    values = {name: value for name, (_, value) in aggregates.items()}
    seeds = (
        rows.groupBy(*partition_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                **aggregate_preceding(Window.partitionBy(*keys).orderBy("_range")),
                "_seed": F.lit(True),
            }
        )
        .dropna("all", subset=list(aggregates))
    )
    seeded_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("_seed"), *order_by
    )
    aggregated = union_all([rows.withColumns(values), seeds]).withColumns(
        aggregate_preceding(seeded_window)
    )
    return aggregated.filter("_seed IS NULL").drop("_seed")
