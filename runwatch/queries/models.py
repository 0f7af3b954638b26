"""Queries that train models on historical runs, save them and score later runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.functions.times import instant
from runwatch.models.durations import DurationModel, duration_examples
from runwatch.models.error_causes import summarize_causes, assign_error_causes
from runwatch.models.error_codes import ErrorCodeModel, code_examples
from runwatch.models.failure_risk import RiskModel, risk_examples
from runwatch.models.schedules import discover_schedules
from runwatch.operators.reliability import get_known_failures
from runwatch.queries.common import AS_OF, TRAINING_CUTOFF, create_views
from runwatch.sources.scratch import materialize, new_scratch_path
from runwatch.sources.store import StateStore


def duration_forecast(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on runs that ended before ``split``; return actual and predicted minutes for runs started at or after it."""
    examples = duration_examples(StateStore(spark, data_dir).read("run_history"))
    model_path = model_path or new_scratch_path(spark, "duration-model")
    DurationModel.fit(examples.filter(F.col("end_time") < instant(split))).save(
        model_path
    )
    return DurationModel.load(spark, model_path).predict(
        examples.filter(F.col("start_time") >= instant(split))
    )


def failure_risk(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on runs that ended before ``split``; return outcome and start-time risk for runs started at or after it."""
    examples = materialize(
        risk_examples(StateStore(spark, data_dir).read("run_history"))
    )
    model = RiskModel.fit(examples.filter(F.col("known_at") < instant(split)))
    model.save(model_path or new_scratch_path(spark, "risk-model"))
    scored = model.predict(examples.filter(F.col("start_time") >= instant(split)))
    return scored.select("instance", "job_id", "run_id", "start_time", "failed", "risk")


def error_code_prediction(
    spark: SparkSession,
    data_dir: str,
    split: datetime = AS_OF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on job failures before the date of ``split`` and predict an error code for every logged failure."""
    examples = materialize(
        code_examples(StateStore(spark, data_dir).read("failure_log"), split.date())
    )
    model = ErrorCodeModel.fit(examples.filter(F.col("role") == "train"))
    model.save(model_path or new_scratch_path(spark, "error-code-model"))
    return model.predict(examples)


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the failed runs and error messages from both platforms by cause."""
    store = StateStore(spark, data_dir)
    return assign_error_causes(
        get_known_failures(store.read("failure_log"), store.read("run_history"))
    )


def error_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a triage summary: one row per cause, with the affected runs and jobs and an example message."""
    return summarize_causes(error_cause_clusters(spark, data_dir))


def schedule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a daily schedule from the observed start times of each flow and job, including unregistered ones."""
    return discover_schedules(create_views(spark, data_dir).observations())
