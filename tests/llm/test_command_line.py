"""Tests that the CLI writes a query's full result and never overwrites an existing directory."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from runwatch.llm.__main__ import main
from tests.llm.corpus import documents, collect_ordered_column, prose


def test_writes_result_and_fails_if_output_exists(spark, tmp_path):
    documents(spark, [prose(80), "too short", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["rules", "--tables", str(tmp_path), "--output", str(tmp_path / "result")]
    main(args)
    assert collect_ordered_column(
        spark.read.parquet(str(tmp_path / "result")), "kept"
    ) == [True, False, False]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
