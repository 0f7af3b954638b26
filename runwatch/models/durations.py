"""Run duration model, trained on history to replace manual estimates.

A run's duration is modeled as its job's baseline times a factor for the weekday it starts on. Both
are fitted as means in log space, which limits the influence of outliers. History is scanned once
and aggregated to at most seven rows per job; the rest of the fit uses those aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwatch.functions.times import MINUTE
from runwatch.operators.keyed import lookup
from runwatch.operators.workload import get_successful_runs
from runwatch.schemas import JOB_KEY
from runwatch.sources.scratch import materialize

_LEVELS_SCHEMA = "instance string, job_id string, level double"
_WEEKDAYS_SCHEMA = "weekday int, effect double"


def duration_examples(history: DataFrame) -> DataFrame:
    """Return distinct successful runs with their duration in ``actual_minutes``."""
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / MINUTE
    return get_successful_runs(history).withColumn("actual_minutes", minutes)


@dataclass(frozen=True)
class DurationModel:
    """Baseline log durations and weekday effects.

    ``levels`` has one row per job, one per instance (null job) and one global row (both null).
    ``weekdays`` has at most seven rows.
    """

    levels: DataFrame
    weekdays: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> DurationModel:
        """Fit on the output of `duration_examples`. Both tables are evaluated lazily, on save or use."""
        run_count, log_sum = F.col("runs"), F.col("total")
        job_weekday_stats = materialize(
            examples.groupBy(*JOB_KEY, _weekday()).agg(
                F.count("*").alias("runs"),
                F.sum(F.log1p("actual_minutes")).alias("total"),
            )
        )
        job_window = Window.partitionBy(*JOB_KEY)
        # Weight jobs equally within each weekday so that a high-volume job does not dominate the effect.
        weekdays = (
            job_weekday_stats.withColumn(
                "excess",
                log_sum / run_count - F.avg(log_sum / run_count).over(job_window),
            )
            .groupBy("weekday")
            .agg(F.avg("excess").alias("effect"))
        )
        levels = (
            job_weekday_stats.join(F.broadcast(weekdays), "weekday")
            .rollup(*JOB_KEY)
            .agg(
                (F.sum(log_sum - run_count * F.col("effect")) / F.sum(run_count)).alias(
                    "level"
                )
            )
        )
        return cls(levels, weekdays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        return cls(
            spark.read.schema(_LEVELS_SCHEMA).parquet(f"{path}/levels"),
            spark.read.schema(_WEEKDAYS_SCHEMA).parquet(f"{path}/weekdays"),
        )

    def save(self, path: str) -> None:
        self.weekdays.write.parquet(f"{path}/weekdays")
        self.levels.write.parquet(f"{path}/levels")

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Unseen jobs fall back to the instance baseline, then to the global one."""
        by_job = self.levels.dropna(subset="job_id").withColumnRenamed(
            "level", "job_level"
        )
        fallbacks = self.levels.filter(F.isnull("job_id"))
        by_instance = fallbacks.select(
            "instance", F.col("level").alias("instance_level")
        )
        global_level = (
            fallbacks.filter(F.isnull("instance")).select(F.max("level")).scalar()
        )
        joined = lookup(
            lookup(runs, by_job, JOB_KEY, "left"), by_instance, ["instance"], "left"
        )
        level = F.coalesce("job_level", "instance_level", global_level, F.lit(0.0))
        minutes = F.greatest(
            F.expm1(level + F.coalesce("effect", F.lit(0.0))), F.lit(0.0)
        )
        return (
            joined.select("*", _weekday())
            .join(F.broadcast(self.weekdays), "weekday", "left")
            .select(*runs.columns, minutes.alias("predicted_minutes"))
        )


def _weekday() -> Column:
    return F.weekday("start_time").alias("weekday")
