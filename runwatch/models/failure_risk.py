"""Predict a run's failure probability using only information available at its start time.

The model is a logistic regression on three features: the job's historical failure rate, whether
its last run failed, and its instance's recent failure rate, which captures outages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILED_STATUSES, SUCCESS, status_in
from runwatch.functions.times import MINUTE, period_index
from runwatch.operators.keyed import lookup_in_large, union_all
from runwatch.operators.ordered import totals_before
from runwatch.schemas import JOB_KEY
from runwatch.sources.scratch import materialize

FEATURES = ("job_odds", "last_failed", "instance_odds")

# Failure rates are smoothed with this many pseudo-observations at the prior rate, to stabilize them for new jobs.
PRIOR_RUNS = 10
PRIOR_RATE = 0.07
# The lookback window for an instance covers its last few complete periods.
RECENT_PERIOD = 20 * MINUTE
RECENT_PERIODS = 3

_RUN_KEY = [*JOB_KEY, "run_id"]


def risk_examples(history: DataFrame) -> DataFrame:
    """Return one example per start of a finished run, with the ``failed`` label, ``known_at`` and `FEATURES`.

    ``known_at`` is when the label became available. Features use only other runs that ended before the start.
    """
    finished = _finished_starts(history)
    return _with_features(finished.drop("outcome"), finished)


def add_inference_features(starts: DataFrame, history: DataFrame) -> DataFrame:
    """Add `FEATURES` to runs that are just starting, identified by instance, job, run id and start time."""
    return _with_features(
        starts.select(*_RUN_KEY, "start_time"), _finished_starts(history)
    )


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression fitted on `FEATURES`."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> RiskModel:
        """Fit on distinct feature rows weighted by count, so that the cost per iteration does not grow with history."""
        weighted = examples.groupBy(
            *FEATURES, F.col("failed").cast("bigint").alias("label")
        ).count()
        # One synthetic example per class keeps the fit well defined when history lacks either class.
        synthetic = examples.sparkSession.range(2, numPartitions=1).select(
            *(F.lit(0.0).alias(name) for name in FEATURES),
            F.col("id").alias("label"),
            F.lit(1).alias("count"),
        )
        training = materialize(weighted.unionByName(synthetic)).withColumn(
            "features", _feature_vector()
        )
        return cls(LogisticRegression(weightCol="count", regParam=1e-4).fit(training))

    @classmethod
    def load(cls, path: str) -> RiskModel:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted failure probability from 0 to 1."""
        scored = self.regression.transform(
            features.withColumn("features", _feature_vector())
        )
        return scored.select(
            *features.columns, vector_to_array("probability")[1].alias("risk")
        )


def _finished_starts(history: DataFrame) -> DataFrame:
    is_failed = ~status_in(SUCCESS)
    return materialize(
        history.filter(status_in(SUCCESS, *FAILED_STATUSES))
        .dropna(subset=[*_RUN_KEY, "start_time"])
        .groupBy(*_RUN_KEY, "start_time")
        .agg(
            F.bool_or(is_failed).alias("failed"),
            F.max(F.greatest("start_time", "end_time")).alias("known_at"),
            F.max(F.when(F.isnotnull("end_time"), is_failed.cast("int"))).alias(
                "outcome"
            ),
        )
    )


def _with_features(starts: DataFrame, finished: DataFrame) -> DataFrame:
    # Timestamp each outcome no earlier than any start of its run, so the label cannot leak into that run's features.
    runs = finished.groupBy(*_RUN_KEY).agg(
        F.max("known_at").alias("at"), F.max("outcome").alias("outcome")
    )
    outcomes = materialize(runs.dropna())
    is_outcome = F.isnotnull("outcome")
    job_aggregates = {
        "job_runs": (F.sum, is_outcome.cast("int")),
        "job_failures": (F.sum, F.col("outcome")),
        "last_end": (F.max, F.when(is_outcome, F.col("at"))),
        "last_failure": (F.max, F.when(F.col("outcome") == 1, F.col("at"))),
    }
    timeline = union_all([starts.withColumn("at", F.col("start_time")), outcomes])
    with_job_stats = totals_before(
        timeline, JOB_KEY, ["at", is_outcome, "run_id"], job_aggregates
    ).filter(~is_outcome)
    period = period_index("at", RECENT_PERIOD)
    instance_stats = (
        outcomes.withColumn(
            "period", F.explode(F.sequence(period + 1, period + RECENT_PERIODS))
        )
        .groupBy("instance", "period")
        .agg(
            F.count("*").alias("instance_runs"),
            F.sum("outcome").alias("instance_failures"),
        )
    )
    return lookup_in_large(
        with_job_stats.withColumn("period", period),
        instance_stats,
        ["instance", "period"],
    ).select(
        *starts.columns,
        _log_odds("job_failures", "job_runs").alias("job_odds"),
        F.when(F.col("last_failure") == F.col("last_end"), 1.0)
        .otherwise(0.0)
        .alias("last_failed"),
        _log_odds("instance_failures", "instance_runs").alias("instance_odds"),
    )


def _log_odds(failures_col: str, runs_col: str) -> Column:
    """Return the smoothed log odds of failure, rounded to one decimal to keep cardinality low."""
    failures, total = (F.coalesce(name, F.lit(0)) for name in (failures_col, runs_col))
    odds = (failures + PRIOR_RUNS * PRIOR_RATE) / (
        total - failures + PRIOR_RUNS * (1 - PRIOR_RATE)
    )
    return F.rint(F.log(odds) * 10) / 10


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES))
