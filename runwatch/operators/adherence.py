"""Schedule adherence: match each day's scheduled slots to runs and identify missed slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.times import (
    SECOND,
    period_index,
    seconds_between,
    add_micros,
    slot_window,
)
from runwatch.operators.keyed import first_per_key
from runwatch.operators.ordered import with_next_run
from runwatch.operators.schedule import explode_schedule_slots
from runwatch.schemas import PLATFORM_JOB_KEY
from runwatch.settings import DEFAULT_RULES, Rules
from runwatch.sources.scratch import materialize

SLOT_KEY = [*PLATFORM_JOB_KEY, "due_at"]


def observed_days(df: DataFrame) -> DataFrame:
    """Return the latest ``last_seen`` per platform and UTC day."""
    return df.groupBy("platform", F.to_date("last_seen").alias("day")).agg(
        F.max("last_seen").alias("last_seen")
    )


def slot_occurrences(
    registry: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Expand each distinct valid slot over its platform's observed days.

    ``clock`` is the platform's latest observation time.
    """
    slots = (
        explode_schedule_slots(registry)
        .select(*PLATFORM_JOB_KEY, "slot_offset")
        .dropna()
        .distinct()
    )
    due_at = add_micros(F.col("day").cast("timestamp"), F.col("slot_offset"))
    return (
        slots.join(_platform_calendars(days), "platform")
        .withColumn("day", F.explode("days"))
        .withColumns(
            {"due_at": due_at, "closed_at": add_micros(due_at, slot_window(rules))}
        )
        .select(*SLOT_KEY, "closed_at", "day", "clock")
    )


def newly_closed_slots(
    registry: DataFrame,
    days: DataFrame,
    previous_days: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return slots whose window is closed as of ``days`` but was not as of ``previous_days``."""
    is_closed = F.col("closed_at") < F.col("clock")
    closed_slots = (
        slot_occurrences(registry, days, rules).filter(is_closed).drop("clock")
    )
    was_closed = F.array_contains("days", F.col("day")) & is_closed
    joined = closed_slots.join(_platform_calendars(previous_days), "platform", "left")
    return joined.filter(~was_closed.eqNullSafe(True)).select(*SLOT_KEY, "closed_at")


def slot_adherence(
    observations: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every slot due so far, with the first run that started in its window and that run's delay."""
    runs = materialize(
        observations.groupBy(
            *PLATFORM_JOB_KEY,
            "start_time",
            "run_id",
            F.to_date("observed_at").alias("day"),
        ).agg(F.max("observed_at").alias("last_seen"))
    )
    slots = slot_occurrences(registry, observed_days(runs), rules).filter(
        F.col("due_at") <= F.col("clock")
    )
    # Slots fall on whole seconds, so only the first run in each second can be a slot's next run.
    starts = runs.select(
        *PLATFORM_JOB_KEY,
        period_index("start_time", SECOND).alias("second"),
        "start_time",
        "run_id",
    )
    first_starts = first_per_key(
        starts, [*PLATFORM_JOB_KEY, "second"], ["start_time", "run_id"]
    ).drop("second")
    matched_run = F.when(
        F.col("next_run.start_time") <= F.col("closed_at"), F.col("next_run")
    )
    return with_next_run(slots, first_starts, PLATFORM_JOB_KEY, "due_at").select(
        *SLOT_KEY,
        matched_run["run_id"].alias("run_id"),
        seconds_between("due_at", matched_run["start_time"]).alias("delay_seconds"),
        matched_run.isNull().alias("missed"),
    )


def start_ranges(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the first and last start time per job, period and observed day.

    Each period is one slot window long. Also supports streaming DataFrames.
    """
    period = period_index("start_time", slot_window(rules)).alias("period")
    return observations.groupBy(
        *PLATFORM_JOB_KEY, period, F.to_date("observed_at").alias("day")
    ).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.max("observed_at").alias("last_seen"),
    )


def fulfilled_slots(
    slots: DataFrame, ranges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return slots whose window contains a run start, using only the output of `start_ranges`.

    A window spans the end of one period and the beginning of the next, so it contains a start if and
    only if it contains the earlier period's last start or the later period's first start.
    """

    def in_window(start_col: str) -> Column:
        return F.col(start_col).between(F.col("due_at"), F.col("closed_at"))

    due_period = period_index("due_at", slot_window(rules))
    binned = slots.select(
        *SLOT_KEY,
        "closed_at",
        F.explode(F.array(due_period, due_period + 1)).alias("period"),
    )
    hits = binned.join(ranges, [*PLATFORM_JOB_KEY, "period"]).filter(
        in_window("first_start") | in_window("last_start")
    )
    return hits.select(*SLOT_KEY)


def _platform_calendars(days: DataFrame) -> DataFrame:
    """Return one row per platform with one entry per day, small enough to broadcast regardless of feed size."""
    return F.broadcast(
        days.groupBy("platform").agg(
            F.collect_set("day").alias("days"), F.max("last_seen").alias("clock")
        )
    )
