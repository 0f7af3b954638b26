"""Deduplication and join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.sources.sizes import is_broadcastable

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with nulls sorted first. Uses an aggregate to reduce rows before the shuffle."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, with nulls sorted first."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order nulls after all other values."""
    return [F.isnull(column).alias(f"no_{column}"), F.col(column)]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("run_id",),
    salted: bool = True,
) -> DataFrame:
    """Join many rows per key to a lookup table with few rows per key (inner, left, semi or anti).

    The table is broadcast if it is small enough. Otherwise the join is salted by ``spread_by``, with a salt count that
    grows with the number of shuffle partitions. This splits hot keys and adds a dedicated shuffle on both sides, which
    adaptive query execution needs in order to split any partitions that are still skewed.

    Salting replicates the whole table, which is wasteful if most keys have few rows. With ``salted=False``, rows are
    counted per key first. Hot keys then use a broadcast join to their subset of the table, and the rest a sort-merge
    join. This scans both sides more than once, so it suits materialized tables. Key types must match on both sides.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    if not salted:
        (hot_rows, other_rows), (hot_table, _) = (
            split_hot_keys(side, keys, counted=rows) for side in (rows, table)
        )
        join_pairs = (hot_rows, F.broadcast(hot_table)), (
            other_rows,
            table.hint("merge"),
        )
        return union_all(
            left.join(right, list(keys), how) for left, right in join_pairs
        )
    salts = F.lit(2 * isqrt(_num_shuffle_partitions(rows)))
    return _salted_join(
        rows.withColumn("_salts", salts),
        table.withColumn("_salts", salts),
        keys,
        how,
        spread_by,
    )


def lookup_in_large(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Join like `lookup` to a table too large to replicate for every salt, at the cost of counting the rows first."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return shuffle_lookup_join(rows, table, keys, how, spread_by)


def shuffle_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Join like `lookup_in_large` without broadcasting the table, for when `is_broadcastable` may underestimate it.

    Only the N most frequent keys are salted, where N is the shuffle partition count. No other key can fill a partition.
    """
    partitions = _num_shuffle_partitions(rows)
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .orderBy(F.desc("count"), "_key")
        .limit(partitions)
    )
    salts = hot_keys.select(
        "_key",
        F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(partitions)).alias(
            "_salts"
        ),
    )
    left, right = (
        side.select("*", key_hash)
        .join(F.broadcast(salts), "_key", "left")
        .drop("_key")
        .fillna({"_salts": 1})
        for side in (rows, table)
    )
    return _salted_join(left, right, keys, how, spread_by)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of the N most frequent keys and the rest, where N is the shuffle partition count.

    No remaining key can fill a partition, so each fits in a single task. Only the hot keys' hashes are broadcast.
    If ``counted`` is given, key frequencies come from it instead, and its key types must match those of ``rows``.
    """
    key = F.xxhash64(*keys)
    counts = (rows if counted is None else counted).groupBy(key.alias("_key")).count()
    hot_keys = F.broadcast(
        counts.orderBy(F.desc("count"), "_key").limit(_num_shuffle_partitions(rows))
    )
    return rows.join(hot_keys, key == F.col("_key"), "left_semi"), rows.join(
        hot_keys, key == F.col("_key"), "left_anti"
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``table``. Expects few ``rows`` per key; ``table`` may have any number."""
    return rows.join(
        prefilter_right_side(rows, table.select(*keys), keys).distinct(),
        list(keys),
        "left_anti",
    )


def prefilter_right_side(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter the right side of a left or anti join with ``rows`` to avoid shuffling the whole table.

    When ``rows`` is small and the table is large, the join keys are broadcast to filter the table during the scan.
    """
    left_keys = rows.select(*keys)
    if is_broadcastable(table) or not is_broadcastable(left_keys):
        return table
    return table.join(F.broadcast(left_keys), list(keys), "left_semi")


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run a salted join. Both sides must have the same salt count (``_salts``) for each key.

    Spark estimates the replicated table at its original size, so without a hint it would broadcast every replica to
    every task. In a sort-merge join, each task sorts only its own partition and can spill to disk.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_by), F.col("_salts"))).drop(
        "_salts"
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable,
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_fn(values, F.struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )
