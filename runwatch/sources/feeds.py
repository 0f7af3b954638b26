"""Parse the platforms' raw JSON responses into typed records with a common schema.

Both readers support batch and streaming input, parse each payload once, and never fail on a malformed
row. A record with both IDs is an *observation* of a run; any other has a rejection ``reason``.
Columns that a job does not select are pruned and never computed.

``job_parameters`` is still the raw JSON value. `snapshots.mask_runs` converts it to a masked
string, which is the only form that a stored table accepts.

Feed rows are not deduplicated. Most jobs take the first or last observation of a run,
which duplicates do not affect, so only jobs that list or count records pay for deduplication.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import (
    FAILURE,
    JOB_FAILED_RESULTS,
    normalize_flow_status,
    derive_job_status,
)
from runwatch.functions.text import non_empty, fill_null
from runwatch.functions.times import from_epoch_millis, from_iso_text
from runwatch.functions.variants import (
    as_id,
    as_integer,
    as_text,
    with_optimizer_barrier,
    with_parsed_json,
)
from runwatch.schemas import get_table_columns
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, Rules

# Leaf fields are variants so that values of the wrong type can be distinguished from valid ones.
FLOW_PAYLOAD_SCHEMA = """struct<
    run_id: variant, pipeline_name: variant, status: variant, message: variant,
    run_start: variant, run_end: variant, last_updated: variant, parameters: variant>"""

_STATE_SCHEMA = """struct<
    life_cycle_state: variant, result_state: variant, state_message: variant,
    termination_details: struct<code: variant, message: variant>>"""
_TASKS_SCHEMA = (
    f"array<struct<task_key: variant, status: {_STATE_SCHEMA}, state: {_STATE_SCHEMA}>>"
)
_JOB_FIELDS = f"""
    job_id: variant, run_id: variant, run_name: variant, run_page_url: variant,
    start_time: variant, end_time: variant, status: {_STATE_SCHEMA}, state: {_STATE_SCHEMA},
    tasks: variant, job_parameters: variant"""
JOB_PAYLOAD_SCHEMA = f"struct<runs: array<struct<{_JOB_FIELDS}>>, {_JOB_FIELDS}>"

_LANDING_COLUMNS = ("poll_id", "instance", "observed_at")
_REPORTED_COLUMNS = (
    "status",
    "start_time",
    "end_time",
    "updated_at",
    "run_name",
    "run_url",
    "job_parameters",
    "tasks",
)
_ERROR_COLUMNS = ("error_code", "error_message", "message_source")
RECORD_COLUMNS = (
    "platform",
    *_LANDING_COLUMNS,
    "position",
    "job_id",
    "run_id",
    "reason",
    *_REPORTED_COLUMNS,
    *_ERROR_COLUMNS,
)


def read_flow_runs(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the flow feed into one record per row."""
    records = with_parsed_json(
        feed, "payload", FLOW_PAYLOAD_SCHEMA, "record"
    ).withColumn("position", F.lit(0))
    return _read(records, _build_flow_mapping(rules))


def read_job_runs(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the job feed into one record per listed run. Each row contains a single run or a page of runs."""
    response = F.col("answer")
    exploded_runs = F.posexplode(
        F.coalesce(response["runs"], F.array(response.dropFields("runs")))
    ).alias("position", "record")
    return _read(
        with_parsed_json(feed, "payload", JOB_PAYLOAD_SCHEMA, "answer").select(
            *_LANDING_COLUMNS, exploded_runs
        ),
        _build_job_mapping(rules),
    )


READERS = {FLOW: read_flow_runs, JOB: read_job_runs}


def split_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid observations and rejected records with their rejection reasons."""
    is_valid = "job_id IS NOT NULL AND run_id IS NOT NULL"
    return records.filter(is_valid), records.filter(f"NOT ({is_valid})").selectExpr(
        *get_table_columns("quarantine")
    )


def resolve_job_state(run_or_task: Column) -> Column:
    """Return a run's or task's ``status`` if it has a life cycle state, falling back to the legacy ``state`` field."""
    status = run_or_task["status"]
    return F.when(as_text(status["life_cycle_state"]) != "", status).otherwise(
        F.coalesce(run_or_task["state"], status)
    )


def parse_task_outcomes(tasks: Column) -> Column:
    """Parse a job record's JSON task list into an array of ``task_key``, ``failed`` and ``message`` structs."""

    def to_outcome(task: Column) -> Column:
        result_state = F.upper(fill_null(as_text(task["state"]["result_state"]), ""))
        return F.struct(
            fill_null(as_text(task["task_key"]), "unknown_task").alias("task_key"),
            result_state.isin(*JOB_FAILED_RESULTS).alias("failed"),
            F.coalesce(*_state_messages(task["state"]).values()).alias("message"),
        )

    def normalize_task(task: Column) -> Column:
        return F.struct(
            task["task_key"].alias("task_key"), resolve_job_state(task).alias("state")
        )

    return F.transform(
        F.transform(F.array_compact(tasks.try_cast(_TASKS_SCHEMA)), normalize_task),
        to_outcome,
    )


class _ColumnMapping(NamedTuple):
    """Column expressions that map a platform's record to the common schema.

    JSON extraction costs far more than any later transformation, so each field is extracted only
    once: first the ``identity`` fields, which jobs filter on, then the other ``values`` for the
    remaining rows. ``columns`` derives the output from both.
    """

    identity: dict[str, Column]
    values: dict[str, Column]
    columns: dict[str, Column]


def _read(records: DataFrame, mapping: _ColumnMapping) -> DataFrame:
    identity_df = with_optimizer_barrier(
        records.withColumns(mapping.identity), "record", *mapping.identity
    )
    mapped_df = identity_df.withColumns(mapping.values).withColumns(mapping.columns)
    return mapped_df.selectExpr(*RECORD_COLUMNS)


@cache
def _build_flow_mapping(rules: Rules) -> _ColumnMapping:
    record = F.col("record")
    null_string = F.lit(None).cast("string")
    status = normalize_flow_status(F.col("reported"))
    timestamp_fields = {
        "start_time": "run_start",
        "end_time": "run_end",
        "updated_at": "last_updated",
    }
    return _ColumnMapping(
        identity={
            "job_id": as_text(record["pipeline_name"]),
            "run_id": as_text(record["run_id"]),
            "reported": as_text(record["status"]),
        },
        values={
            "status": status,
            "message": F.when(
                status == FAILURE,
                fill_null(as_text(record["message"]), rules.no_message),
            ),
            "job_parameters": record["parameters"],
            **{
                name: from_iso_text(as_text(record[field]))
                for name, field in timestamp_fields.items()
            },
        },
        columns={
            **_common_columns(FLOW),
            "error_code": F.when(F.col("status") == FAILURE, ""),
            "error_message": non_empty("message"),
            "tasks": F.lit(None).cast("variant"),
            **dict.fromkeys(["run_name", "run_url", "message_source"], null_string),
        },
    )


@cache
def _build_job_mapping(rules: Rules) -> _ColumnMapping:
    record = F.col("record")
    state = resolve_job_state(record)
    status = derive_job_status(F.col("life_cycle"), F.col("result"))
    task_errors = F.filter(
        parse_task_outcomes(record["tasks"]),
        lambda task: task["failed"] & task["message"].isNotNull(),
    )
    task_messages = F.transform(
        F.slice(task_errors, 1, rules.quoted_task_errors),
        lambda task: F.concat(task["task_key"], F.lit(": "), task["message"]),
    )
    # Candidate sources for a failed job's error message, in priority order.
    messages = _state_messages(state) | {
        "tasks": F.array_join(task_messages, "; "),
        "none": F.lit(rules.no_message),
    }
    code = fill_null(as_text(state["termination_details"]["code"]), "")
    error = F.struct(
        code.alias("code"),
        *(message.alias(source) for source, message in messages.items()),
    )
    return _ColumnMapping(
        identity={
            "job_id": as_id(record["job_id"]),
            "run_id": as_id(record["run_id"]),
            "life_cycle": as_text(state["life_cycle_state"]),
            "result": as_text(state["result_state"]),
        },
        values={
            "status": status,
            "start_millis": as_integer(record["start_time"]),
            "end_millis": as_integer(record["end_time"]),
            "run_name": as_text(record["run_name"]),
            "run_url": as_text(record["run_page_url"]),
            "job_parameters": record["job_parameters"],
            "tasks": record["tasks"],
            "error": F.when(status == FAILURE, error),
        },
        columns={
            **_common_columns(JOB),
            "start_time": from_epoch_millis(F.col("start_millis")),
            "end_time": from_epoch_millis(F.col("end_millis")),
            "updated_at": F.lit(None).cast("timestamp"),
            "error_code": F.col("error.code"),
            "error_message": F.coalesce(
                *(non_empty(f"error.{source}") for source in messages)
            ),
            "message_source": F.coalesce(
                *(F.when(F.col(f"error.{source}") != "", source) for source in messages)
            ),
        },
    )


def _common_columns(platform: str) -> dict[str, Column]:
    job_id = non_empty("job_id")
    run_id = non_empty("run_id")
    reason = (
        F.when(F.isnull("record"), "bad_json")
        .when(job_id.isNull(), "no_job_id")
        .when(run_id.isNull(), "no_run_id")
    )
    return {
        "platform": F.lit(platform),
        "job_id": job_id,
        "run_id": run_id,
        "reason": reason,
    }


def _state_messages(state: Column) -> dict[str, Column]:
    return {
        "state": non_empty(as_text(state["state_message"])),
        "termination": non_empty(as_text(state["termination_details"]["message"])),
    }
