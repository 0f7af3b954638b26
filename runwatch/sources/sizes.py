"""Estimate a DataFrame's size without evaluating it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's size for a plan is the compressed one for stored tables, and estimated generously after a join. It leaves
    out the rows that an explode adds, so it says little about a table with a row per slot or per tick.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
