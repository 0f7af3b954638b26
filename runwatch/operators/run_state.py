"""Upsert observed runs into the run table, and log each failure once.

The inputs are *run events*: observations with ``seen_at``, the time at which the monitor
recorded them, and ``schedule``, the slot that they were recorded for or an empty string.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE
from runwatch.functions.times import instant
from runwatch.operators.keyed import anti_join, first_per_key, prefilter_right_side
from runwatch.operators.snapshots import OBSERVATION_ORDER, mask_runs
from runwatch.schemas import get_table_columns
from runwatch.settings import DEFAULT_RULES, JOB, Rules

# Columns that a later event may update in a stored run; all others are immutable after insert.
MUTABLE_COLUMNS = ("status", "end_time", "job_parameters", "modified_at")

_RUN_VALUE_COLUMNS = [name for name in get_table_columns("runs") if name != "run_id"]
_FIRST_OBSERVATION_COLUMNS = ("platform", "job_id", "instance", "start_time", "run_url")
_LAST_OBSERVATION_COLUMNS = ("status", "end_time", "job_parameters")
_FIRST_FAILURE_COLUMNS = (
    *_FIRST_OBSERVATION_COLUMNS,
    "end_time",
    "error_code",
    "error_message",
    "run_name",
)


def to_run_events(observations: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert observations to run events with no slot. ``seen_at`` is ``now`` if given, otherwise ``observed_at``."""
    seen_at = F.col("observed_at") if now is None else instant(now)
    return observations.withColumns({"seen_at": seen_at, "schedule": F.lit("")})


def get_first_failures(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each run's first failed observation, with its error and any extra columns. Supports streaming input."""
    failures = observations.filter(F.col("status") == FAILURE)
    columns = dict.fromkeys(
        ["run_id", *_FIRST_FAILURE_COLUMNS, *extra_columns, *OBSERVATION_ORDER]
    )
    return first_per_key(failures.select(*columns), ["run_id"], OBSERVATION_ORDER)


def milestone_aggregates() -> list[Column]:
    """Return aggregates that find a run's ``first``, ``last`` and first ``failure`` observations in one pass."""
    sort_key = F.struct(*OBSERVATION_ORDER)
    failure_sort_key = F.when(F.col("status") == FAILURE, sort_key)
    order_fields = ["observed_at", sort_key.alias("order")]
    return [
        F.min_by(F.struct(*_FIRST_OBSERVATION_COLUMNS, *order_fields), sort_key).alias(
            "first"
        ),
        F.max_by(F.struct(*_LAST_OBSERVATION_COLUMNS, *order_fields), sort_key).alias(
            "last"
        ),
        F.min_by(
            F.struct(*_FIRST_FAILURE_COLUMNS, "job_parameters", *order_fields),
            failure_sort_key,
        ).alias("failure"),
    ]


def mask_milestones(milestones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply `snapshots.mask_runs` to milestones aggregated from unmasked observations."""
    for name in ("last", "failure"):
        flattened_df = milestones.select(
            "*", f"{name}.order.platform", f"{name}.job_parameters"
        )
        masked_struct = F.col(name).withField("job_parameters", F.col("job_parameters"))
        milestones = (
            mask_runs(flattened_df, rules)
            .withColumn(name, masked_struct)
            .select(*milestones.columns)
        )
    return milestones


def milestones_to_updates(
    milestones: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build one update per run, with immutable values from its first observation and mutable ones from its last."""
    created_at = F.col("first.observed_at") if now is None else instant(now)
    modified_at = F.col("last.observed_at") if now is None else instant(now)
    immutable = {name: F.col(f"first.{name}") for name in _FIRST_OBSERVATION_COLUMNS}
    mutable = {name: F.col(f"last.{name}") for name in _LAST_OBSERVATION_COLUMNS}
    return milestones.withColumns(
        {
            **immutable,
            **mutable,
            "schedule": F.lit(""),
            **_audit_columns(created_at, modified_at),
        }
    )


def milestones_to_failures(
    milestones: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the first failure of each failed run as a run event."""
    return to_run_events(
        milestones.filter(F.col("failure").isNotNull()).select("run_id", "failure.*"),
        now,
    )


def to_run_updates(run_events: DataFrame) -> DataFrame:
    """Add audit columns to run events so that they have every column of the run table."""
    return run_events.withColumns(_audit_columns(F.col("seen_at"), F.col("seen_at")))


def upsert_runs(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the run table with ``updates`` upserted. Expects at most one update per run id."""
    return merge_run_updates(join_stored_runs(updates, runs, "full"))


def join_stored_runs(
    updates: DataFrame, runs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``stored``, each run's existing row or null for a new run. A full join also keeps runs without an update."""
    stored_runs = (
        runs if how == "full" else prefilter_right_side(updates, runs, ["run_id"])
    )
    return updates.join(
        stored_runs.select("run_id", F.struct(*_RUN_VALUE_COLUMNS).alias("stored")),
        "run_id",
        how,
    )


def merge_run_updates(updates: DataFrame, *extra_exprs: str) -> DataFrame:
    """Merge the output of `join_stored_runs` into run table rows, appending any extra SQL expressions.

    Values are chosen by which side of the join exists rather than coalesced, so an update can clear an end time.
    """

    def merge_expr(name: str) -> str:
        keep_stored = (
            "modified_at IS NULL" if name in MUTABLE_COLUMNS else "stored IS NOT NULL"
        )
        return f"IF({keep_stored}, stored.{name}, {name}) AS {name}"

    return updates.selectExpr(
        "run_id", *map(merge_expr, _RUN_VALUE_COLUMNS), *extra_exprs
    )


def build_failure_log_entries(
    failure_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert failure events to failure log rows, truncating error messages from the job platform."""
    message = F.col("error_message")
    truncated_message = F.when(
        F.col("platform") == JOB,
        F.left(message, F.lit(rules.logged_job_message_length)),
    )
    entries = to_run_updates(failure_events).withColumns(
        {
            "failed_time": F.col("seen_at"),
            "error_message": truncated_message.otherwise(message),
        }
    )
    return entries.select(*get_table_columns("failure_log"))


def get_unlogged_failures(
    failure_events: DataFrame, failure_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return new failure log rows, given one failure event per run. Logged messages are never overwritten."""
    return build_failure_log_entries(
        anti_join(failure_events, failure_log, ["run_id"]), rules
    )


def _audit_columns(created_at: Column, modified_at: Column) -> dict[str, Column]:
    return {
        "created_at": created_at,
        "modified_at": modified_at,
        "as_of_date": F.to_date(created_at),
    }
