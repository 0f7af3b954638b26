"""Apply a NumPy function to a text column in size-limited Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from runwatch.llm.frames import with_fields

BATCH_CHARS = 1 << 20


def batched_texts(
    texts: Iterable[str], max_chars: int = BATCH_CHARS
) -> Iterator[list[str]]:
    """Yield consecutive batches of about ``max_chars`` characters. An oversized text gets its own batch, unsplit."""
    batch, batch_chars = [], 0
    for text in texts:
        if batch and batch_chars + len(text) > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(text)
        batch_chars += len(text) + 1
    if batch:
        yield batch


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[[list[str]], Sequence],
    output_schema: str,
    max_chars: int = BATCH_CHARS,
) -> DataFrame:
    """Add the columns in ``output_schema`` (DDL) using ``func``, which maps a list of texts to one array per column.

    Only the text column is serialized to Python. Nulls are passed as ``""``, and invalid UTF-8 as U+FFFD.
    """
    result_type = DataType.fromDDL(output_schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (
            (value.as_py() or b"").decode(errors="replace")
            for encoded in input_batches
            for value in encoded
        )
        for batch in batched_texts(texts, max_chars):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(func(batch), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_fields(
        docs,
        arrow_function(docs.sparkSession, process_batches, result_type)(
            F.col(text_col).cast("binary")
        ),
    )


def arrow_function(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: DataType | str,
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF that runs in the executors' Python workers. It may rebatch its output."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    _add_package_to_worker_path(spark)
    # Marked nondeterministic only to stop the optimizer from evaluating it twice, in a filter and a projection.
    return F.arrow_udf(run, result_type).asNondeterministic()


def group_records_by_text(
    text_index: np.ndarray, num_texts: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group records into one list per text. Records are given as one array per field, sorted by ``text_index``."""
    offsets = np.searchsorted(text_index, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the workers' ``PYTHONPATH``.

    Workers without access to it need the package installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
