"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from runwatch.sources import files

LOCAL_FOLDER_VARIABLE = "RUNWATCH_LOCAL_SCRATCH"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may name one in `LOCAL_FOLDER_VARIABLE` instead."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root and sc.master.partition("[")[0] == "local":
        scratch_root = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not scratch_root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{_current_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back, optionally in another session.

    The result survives executor loss, has no lineage and has a known size, so downstream
    joins decide whether to broadcast from its actual size rather than an estimate.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new directory and delete it on exit."""
    scope_dir = new_scratch_path(spark, "work")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
    file_system.mkdirs(hadoop_path)
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_system.delete(hadoop_path, True)
