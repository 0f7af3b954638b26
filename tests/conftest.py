from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from runwatch import StateStore, build_session
from runwatch.sources import files
from tests.support.builders import write_tables
from tests.support.tangle import RandomDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    """Return a directory of small, randomly generated tables with many edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **RandomDataset(seed=1, runs=400).tables()
    )


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def store_on(spark, tmp_path_factory):
    """Return a factory that creates a store initialized from a directory of tables."""
    return lambda folder, **options: StateStore(
        spark, tmp_path_factory.mktemp("store"), folder, **options
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing so small tables use salted joins and many partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that injects and expects a failure just before or after a commit is published."""

    @contextmanager
    def inject_commit_failure(after: int = 0, published: bool = False):
        original_publish = files.publish_text
        allowed_commits = iter(range(after))

        def publish_or_fail(*args):
            should_fail = next(allowed_commits, None) is None
            if published or not should_fail:
                original_publish(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
