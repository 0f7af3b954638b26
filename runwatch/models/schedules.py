"""Infer each job's daily schedule from its run start times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.text import non_empty
from runwatch.functions.times import DAY, MINUTE, period_index
from runwatch.schemas import PLATFORM_JOB_KEY
from runwatch.sources.scratch import materialize

# A run is on time if it starts at most this many minutes after the scheduled time.
ON_TIME_TOLERANCE_MINUTES = 2
# If two candidate times are within this many minutes, only the one with higher support is kept.
SEPARATION_MINUTES = 10
# Minimum fraction of a job's observed days on which a scheduled time must have an on-time run.
REGULAR_SHARE = 0.4

_MINUTES_PER_DAY = DAY // MINUTE


def discover_schedules(observations: DataFrame) -> DataFrame:
    """Return each job's ``run_count`` and ``schedule``: the times of day at which it regularly starts, or null.

    Manual reruns and late starts rarely recur at the same minute. Starts are first aggregated to the set of days per
    minute of day, so a window partition is bounded by the minutes in a day regardless of run volume.
    """
    timed = observations.dropna(subset="start_time").withColumn(
        "at", period_index("start_time", MINUTE)
    )
    starts = materialize(timed.select(*PLATFORM_JOB_KEY, "run_id", "at").distinct())
    minute = F.pmod("at", F.lit(_MINUTES_PER_DAY))
    day = F.floor(F.col("at") / _MINUTES_PER_DAY)
    job_stats = starts.groupBy(*PLATFORM_JOB_KEY).agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct(day).alias("job_days"),
    )
    days_by_minute = starts.groupBy(*PLATFORM_JOB_KEY, minute.alias("minute")).agg(
        F.collect_set(day).alias("days")
    )

    # Duplicate minutes near midnight into the adjacent day so that the window frames wrap around.
    margin = SEPARATION_MINUTES + ON_TIME_TOLERANCE_MINUTES
    shifted_minutes = F.array(
        *(F.col("minute") + shift for shift in (-_MINUTES_PER_DAY, 0, _MINUTES_PER_DAY))
    )
    window = Window.partitionBy(*PLATFORM_JOB_KEY).orderBy("place")
    on_time_days = F.array_distinct(
        F.flatten(
            F.collect_list("days").over(
                window.rangeBetween(0, ON_TIME_TOLERANCE_MINUTES)
            )
        )
    )
    score = F.struct(
        "support", F.size("days").alias("exact"), (-F.col("place")).alias("earliness")
    )
    peaks = (
        days_by_minute.withColumn("place", F.explode(shifted_minutes))
        .filter(F.col("place").between(-margin, _MINUTES_PER_DAY + margin))
        .withColumn("support", F.size(on_time_days))
        .withColumn(
            "is_peak",
            score
            == F.max(score).over(
                window.rangeBetween(-SEPARATION_MINUTES, SEPARATION_MINUTES)
            ),
        )
        .filter("is_peak AND place = minute")
    )
    is_regular = F.col("support") >= F.greatest(
        F.least("job_days", F.lit(2)), REGULAR_SHARE * F.col("job_days")
    )
    slot_time = F.when(
        is_regular, F.date_format(F.timestamp_micros(F.col("minute") * MINUTE), "HH:mm")
    )
    candidates = job_stats.join(peaks, PLATFORM_JOB_KEY, "left").groupBy(
        *PLATFORM_JOB_KEY, "run_count"
    )
    return candidates.agg(
        non_empty(F.array_join(F.sort_array(F.collect_set(slot_time)), ",")).alias(
            "schedule"
        )
    )
