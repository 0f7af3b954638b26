"""Reconstruct point-in-time platform poll results from the landed observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions.parameters import (
    is_secret,
    mask_parameters,
    normalize_parameters,
)
from runwatch.functions.text import fill_null
from runwatch.functions.times import SECOND, instant
from runwatch.functions.variants import as_scalar_text
from runwatch.operators.keyed import last_per_key
from runwatch.schemas import PLATFORM_JOB_KEY, RECORD_KEY
from runwatch.settings import DEFAULT_RULES, FLOW, Rules

# Chronological sort order for a run's observations; "flow" sorts before "job".
OBSERVATION_ORDER = ["observed_at", "platform", "poll_id", "position"]
STATE_COLUMNS = ("status", "start_time", "end_time", "updated_at", "run_url")
DETAIL_COLUMNS = ("run_name", "job_parameters", "error_code", "error_message")
_POLL_COLUMNS = (
    "run_id",
    "job_id",
    "instance",
    "reason",
    *STATE_COLUMNS,
    *OBSERVATION_ORDER,
)


def filter_observed_as_of(observations: DataFrame, now: datetime) -> DataFrame:
    """Return records observed at or before ``now``. Predicate pushdown avoids parsing later records."""
    return observations.filter(F.col("observed_at") <= instant(now))


def build_feed_snapshot(
    observations: DataFrame, now: datetime, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return each run's latest observation as of ``now``. Only the selected columns are parsed and shuffled."""
    as_of_df = filter_observed_as_of(observations, now).select(
        "run_id", "job_id", "instance", *columns, *OBSERVATION_ORDER
    )
    return last_per_key(as_of_df, ["run_id", "platform"], OBSERVATION_ORDER).withColumn(
        "seen_at", instant(now)
    )


def latest_runs(snapshot: DataFrame, limit: int) -> DataFrame:
    """Return each job's latest runs, ranked in ``recency``: flows by update time, jobs by start time.

    Spark also applies this rank filter before the shuffle, so each task sends at most ``limit``
    rows per job, even for hot keys.
    """
    sort_key = F.when(F.col("platform") == FLOW, F.col("updated_at")).otherwise(
        F.col("start_time")
    )
    job_window = Window.partitionBy("seen_at", *PLATFORM_JOB_KEY)
    recency_window = job_window.orderBy(sort_key.desc_nulls_last(), F.desc("run_id"))
    return snapshot.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= limit
    )


def select_states_with_source_file(records: DataFrame) -> DataFrame:
    """Select the polling columns and each record's source file. ``records`` must come directly from a feed."""
    return records.select(*_POLL_COLUMNS).withColumn("feed_file", F.input_file_name())


def filter_visible_states(states: DataFrame, since: datetime) -> DataFrame:
    """Keep the `select_states_with_source_file` rows visible to a poll at some whole second from ``since`` on.

    ``visible_from`` is the first such second; only the latest observation per run and ``visible_from``
    is kept. Every invalid record is kept exactly once so that it can be quarantined.
    """
    observed_micros = F.unix_micros(F.greatest("observed_at", instant(since)))
    keyed_states = states.select(
        *_POLL_COLUMNS,
        "feed_file",
        F.timestamp_micros(observed_micros + F.pmod(-observed_micros, SECOND)).alias(
            "visible_from"
        ),
        F.when(F.col("reason").isNotNull(), F.concat_ws("/", *RECORD_KEY)).alias(
            "reject"
        ),
    )
    return last_per_key(
        keyed_states,
        ["run_id", "platform", "visible_from", "reject"],
        OBSERVATION_ORDER,
    )


def build_run_versions(states: DataFrame) -> DataFrame:
    """Add ``visible_until`` to valid observations from `filter_visible_states` (at most one per run per second)."""
    run_window = Window.partitionBy("run_id", "platform").orderBy("visible_from")
    return states.withColumn("visible_until", F.lead("visible_from").over(run_window))


def is_visible_at(tick: Column) -> Column:
    return (F.col("visible_from") <= tick) & (
        F.isnull("visible_until") | (tick < F.col("visible_until"))
    )


def get_snapshot_as_of(versions: DataFrame, now: datetime | Column) -> DataFrame:
    """Return the snapshot as of ``now`` by filtering the output of `build_run_versions`."""
    return versions.filter(is_visible_at(instant(now))).withColumn(
        "seen_at", instant(now)
    )


def mask_runs(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert raw ``job_parameters`` to the masked JSON string that is stored.

    This is the most expensive part of reading a record, so jobs do it after dropping superseded observations.
    """
    masked_json = (
        F.when(F.size("masked") > 0, F.to_json("masked"))
        .when(F.col("platform") == FLOW, "{}")
        .otherwise("")
    )
    return (
        observations.withColumn("masked", _masked_parameters(rules))
        .withColumn("job_parameters", masked_json)
        .drop("masked")
    )


def explode_parameters(
    observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per distinct observation and parameter, with secrets masked."""
    deduped_df = last_per_key(
        observations.select(*RECORD_KEY, "run_id", "job_parameters"),
        RECORD_KEY,
        ["run_id"],
    )
    entries = deduped_df.select(
        *RECORD_KEY,
        "run_id",
        F.explode(_masked_parameters(rules)).alias("name", "value"),
    )
    return entries.select(
        *RECORD_KEY,
        "name",
        "run_id",
        is_secret(F.col("name"), rules).alias("masked"),
        as_scalar_text(F.col("value")).alias("value_text"),
        fill_null(F.to_json("value"), "null").alias("value_json"),
    )


@cache
def _masked_parameters(rules: Rules) -> Column:
    return mask_parameters(normalize_parameters(F.col("job_parameters")), rules)
