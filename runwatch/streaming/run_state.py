"""Incrementally update the run table and the failure log from the streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.operators import run_state
from runwatch.operators.keyed import prefilter_right_side
from runwatch.operators.registry import with_run_url
from runwatch.plans.ingest import quarantine_records
from runwatch.plans.views import StreamingViews, Views
from runwatch.schemas import get_table_columns
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, upsert
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start

# Compare each run's first, last and first failed observation in a batch with those already merged. The markers
# first_seen and first_failed exist only for rows that this stream inserted or logged itself.
_COMPARISONS = {
    "is_own": "stored IS NULL OR first_seen IS NOT NULL",
    "is_earlier": "coalesce(first.order < first_seen, stored IS NULL)",
    "is_later": "coalesce(last.order > last_seen, true) AND coalesce(last.observed_at >= stored.modified_at, true)",
    "fails_earlier": "failure IS NOT NULL AND coalesce(failure.order < first_failed, logged IS NULL)",
}
_NEXT_MARKER_EXPRESSIONS = (
    "run_id",
    "IF(is_earlier, first.order, first_seen) AS first_seen",
    "greatest(last.order, last_seen) AS last_seen",
    "IF(fails_earlier, failure.order, first_failed) AS first_failed",
)


def stream_run_state(store: StateStore, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert every observed run, log each failed run once, and quarantine invalid records.

    For pre-existing runs, only status, end time and modification time are updated. The query is stateless: each batch
    is aggregated per run and merged using the markers in ``run_marks``, so late rows correct only the affected columns.
    """

    def aggregate_batch(records: DataFrame) -> DataFrame:
        is_valid = F.isnull("reason")
        grouped = records.groupBy(
            F.when(is_valid, F.col("run_id")).alias("run_id"),
            F.when(~is_valid, F.struct(*get_table_columns("quarantine"))).alias(
                "reject"
            ),
        )
        return run_state.mask_milestones(
            grouped.agg(*run_state.milestone_aggregates()), store.rules
        )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        registry = Views(store).registry
        compared = materialize(
            _compare_with_stored(batch.dropna(subset="run_id"), store)
        )
        changed = compared.filter("is_later OR (is_earlier AND stored IS NOT NULL)")
        updates = with_run_url(
            run_state.milestones_to_updates(changed), registry, store.rules
        )
        failures = with_run_url(
            run_state.milestones_to_failures(compared.filter("fails_earlier")),
            registry,
            store.rules,
        )
        return [
            upsert(
                "runs",
                updates.selectExpr(*map(_merge_expression, get_table_columns("runs"))),
            ),
            upsert(
                "failure_log",
                run_state.build_failure_log_entries(failures, store.rules),
            ),
            upsert("run_marks", compared.selectExpr(*_NEXT_MARKER_EXPRESSIONS)),
            quarantine_records(
                store, batch.filter(F.isnull("run_id")).select("reject.*")
            ),
        ]

    records = (
        StreamingViews(store, options=pace.source_options)
        .records()
        .drop("tasks", "message_source", "updated_at")
    )
    return start("run-state", records, store, process_batch, pace, aggregate_batch)


def _compare_with_stored(milestones: DataFrame, store: StateStore) -> DataFrame:
    markers, failure_log = (
        prefilter_right_side(milestones, store.read(table), ["run_id"])
        for table in ("run_marks", "failure_log")
    )
    return (
        run_state.join_stored_runs(milestones, store.read("runs"))
        .join(markers, "run_id", "left")
        .join(
            failure_log.select("run_id", F.lit(True).alias("logged")).distinct(),
            "run_id",
            "left",
        )
        .withColumns(
            {name: F.expr(comparison) for name, comparison in _COMPARISONS.items()}
        )
    )


def _merge_expression(column: str) -> str:
    if column == "run_id":
        return column
    if column == "job_parameters":
        update_condition = "is_later AND is_own"
    else:
        update_condition = (
            "is_later"
            if column in run_state.MUTABLE_COLUMNS
            else "is_earlier OR stored IS NULL"
        )
    return f"IF({update_condition}, {column}, stored.{column}) AS {column}"
