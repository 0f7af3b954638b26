"""Default timestamps and shared view and store factories for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from runwatch.plans.views import Views
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import new_scratch_path
from runwatch.sources.store import StateStore, replace
from runwatch.sources.tables import empty_table

# Queries never read the wall clock, so results are reproducible. Override these defaults through query arguments.
AS_OF = datetime(2025, 3, 18, 22, 0, tzinfo=UTC)
AFTER_MIDNIGHT = datetime(2025, 3, 19, 0, 10, tzinfo=UTC)
FIRST_MISSED_TICK = datetime(2025, 3, 18, 21, 45, tzinfo=UTC)
LAST_MISSED_TICK = datetime(2025, 3, 19, 0, 15, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def create_views(spark: SparkSession, data_dir: str, *platforms: str) -> Views:
    """Create views for the given platforms, defaulting to all platforms."""
    return Views(StateStore(spark, data_dir), platforms or PLATFORMS)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *empty_tables: str
) -> StateStore:
    """Create a scratch store seeded from ``data_dir``. Tables named in ``empty_tables`` start empty."""
    store = StateStore(spark, new_scratch_path(spark, "store"), data_dir)
    if empty_tables:
        store.commit(
            "emptied",
            [replace(table, empty_table(spark, table)) for table in empty_tables],
        )
    return store
