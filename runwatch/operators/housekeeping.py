"""Run table maintenance: archiving, compaction and masking of stored secrets."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.parameters import is_secret
from runwatch.functions.statuses import canonical_status
from runwatch.functions.text import non_empty
from runwatch.functions.times import instant
from runwatch.functions.variants import (
    JSON_OBJECT,
    as_text,
    object_members,
    with_parsed_json,
)
from runwatch.operators.keyed import anti_join, first_per_key, nulls_last
from runwatch.schemas import get_table_columns
from runwatch.settings import DEFAULT_RULES, Rules

# A run's latest version is the row that sorts last by these columns. Using every non-key column breaks all ties.
_VERSION_ORDER = (
    "modified_at",
    "end_time",
    "start_time",
    "status",
    "job_id",
    "instance",
    "as_of_date",
    "error_message",
    "created_at",
    "run_url",
)


def archive_runs(
    runs: DataFrame, history: DataFrame, failure_log: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the runs to keep live and the rows to append to history. Archived rows include their first logged error.

    Yesterday's runs are retained because worklists and reports still read them.
    """
    is_expired = F.col("as_of_date") < F.date_sub(F.to_date(instant(now)), 1)
    first_errors = first_per_key(
        failure_log.select("run_id", "failed_time", "error_message"),
        ["run_id"],
        [*nulls_last("failed_time"), *nulls_last("error_message")],
    )
    to_archive = anti_join(runs.filter(is_expired), history, ["run_id"]).join(
        first_errors, "run_id", "left"
    )
    return runs.filter(~is_expired | F.isnull("as_of_date")), to_archive.select(
        *get_table_columns("run_history")
    )


def compact_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per run with its ``versions`` count and, separately, the rows with a null ``run_id``."""
    valid_rows = history.dropna(subset="run_id").withColumn(
        "status", canonical_status("status")
    )
    latest = valid_rows.groupBy("run_id").agg(
        F.max(F.struct(*_VERSION_ORDER)).alias("row"), F.count("*").alias("versions")
    )
    compacted = latest.select("run_id", "row.*", "versions").select(
        *get_table_columns("run_history"), "versions"
    )
    return compacted, history.filter(F.isnull("run_id"))


def scrub_secrets(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mask secrets in stored ``job_parameters``, and add ``outcome`` and ``masked_count`` columns.

    Values that are not JSON objects cannot be checked, so they are set to null. Non-secret fields are preserved
    verbatim, and every occurrence of a duplicate key is checked.
    """
    raw_json = F.col("job_parameters")
    outcome = F.col("outcome")

    def mask_member(member: Column) -> Column:
        name, value = (
            F.get(extract(member["fields"]), 0)
            for extract in (F.map_keys, F.map_values)
        )
        is_exposed = is_secret(name, rules) & ~as_text(value).eqNullSafe(rules.mask)
        masked = F.when(
            is_exposed,
            F.concat(member["quoted_name"], F.lit(f":{json.dumps(rules.mask)}")),
        )
        return F.struct(
            F.when(is_exposed, name).alias("exposed"),
            masked.otherwise(member["text"]).alias("text"),
        )

    exposed_names = F.array_distinct(F.array_compact("members.exposed"))
    outcome_expr = (
        F.when(non_empty(raw_json).isNull(), "empty")
        .when(F.isnull("fields"), "unreadable")
        .when(F.col("masked_count") == 0, "clean")
        .otherwise("masked")
    )
    scrubbed = F.when(
        outcome == "masked",
        F.concat(F.lit("{"), F.array_join("members.text", ","), F.lit("}")),
    )
    return (
        with_parsed_json(df, "job_parameters", JSON_OBJECT, "fields")
        .withColumn(
            "members",
            F.when(
                F.isnotnull("fields"),
                F.transform(object_members(raw_json), mask_member),
            ),
        )
        .withColumn("masked_count", F.coalesce(F.array_size(exposed_names), F.lit(0)))
        .withColumn("outcome", outcome_expr)
        .withColumn("job_parameters", scrubbed.when(outcome != "unreadable", raw_json))
        .drop("fields", "members")
    )
