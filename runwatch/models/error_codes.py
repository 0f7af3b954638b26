"""Predict an error code from a message. Job failures provide the training labels; flow failures are unlabeled."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.text import fill_null, tokenize
from runwatch.operators.keyed import lookup

# Maximum vocabulary size. Words are ranked by document frequency, so one-off ids are dropped first.
VOCABULARY_SIZE = 1 << 16
# Word counts per code are sparse, so standard add-one smoothing would overwhelm the signal for rare codes.
SMOOTHING = 0.001


def code_examples(failure_log: DataFrame, test_from: date) -> DataFrame:
    """Return distinct logged messages with a ``role`` of train, test or unlabeled.

    If a run was logged on or after ``test_from``, all of its messages are held out from training.
    """
    failures = failure_log.dropna(subset="run_id")
    examples = (
        failures.filter(F.col("error_message") != "")
        .select(
            "run_id", fill_null("error_code", "").alias("error_code"), "error_message"
        )
        .distinct()
    )
    recent = (
        failures.filter(F.col("as_of_date") >= test_from)
        .select("run_id", F.lit(True).alias("recent"))
        .distinct()
    )
    role = (
        F.when(F.col("error_code") == "", "unlabeled")
        .when(F.col("recent"), "test")
        .otherwise("train")
    )
    return lookup(examples, recent, ["run_id"], "left", ["error_message"]).select(
        *examples.columns, role.alias("role")
    )


@dataclass(frozen=True)
class ErrorCodeModel:
    """Naive Bayes on binary bag-of-words features, so that a long stack trace does not outweigh the first line."""

    stages: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> ErrorCodeModel:
        """Fit on messages labeled with ``error_code``. With no examples, the model predicts null."""
        indexer = StringIndexer(
            inputCol="error_code", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(examples)
        if not indexer.labels:
            null_prediction_sql = (
                "SELECT *, CAST(NULL AS STRING) AS predicted_code FROM __THIS__"
            )
            return cls(PipelineModel([SQLTransformer(statement=null_prediction_sql)]))
        stages = [
            CountVectorizer(
                inputCol="words",
                outputCol="features",
                vocabSize=VOCABULARY_SIZE,
                binary=True,
            ),
            NaiveBayes(smoothing=SMOOTHING),
            IndexToString(
                inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(_with_words(indexer.transform(examples)))
        )

    @classmethod
    def load(cls, path: str) -> ErrorCodeModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    def predict(self, failures: DataFrame) -> DataFrame:
        """Add ``predicted_code``, based only on ``error_message``."""
        return self.stages.transform(_with_words(failures)).select(
            *failures.columns, "predicted_code"
        )


def _with_words(failures: DataFrame) -> DataFrame:
    return failures.withColumn("words", tokenize(fill_null("error_message", "")))
