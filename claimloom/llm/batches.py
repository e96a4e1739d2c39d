"""Helpers for applying Python functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column with the columns in `schema`, returning one row per input row.

    `func` receives about SLICE_BYTES of complete UTF-8 texts, with nulls as empty bytes, and
    returns one sequence per new column. Other columns pass through unless a new column has the
    same name.
    """
    new_fields = StructType.fromDDL(schema)
    replaced_cols = {column.lower(), *new_fields.names}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_cols
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *new_fields]
    )
    arrow_types = to_arrow_schema(new_fields).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            arrays = map(pa.array, func(to_utf8_bytes(batch[column])), arrow_types)
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *arrays],
                output_schema.names,
            )

    return map_batches(df, process_batches, output_schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on large rows, releasing unused Arrow memory after each task."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(run_and_release, schema)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few slices, unless it is already configured.

    The 64 MB default is buffered several times in both the JVM and Python, all off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    return df


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into at most SLICE_BYTES of `column` plus one row each."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = (
            length_func(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(sizes.cumsum() // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
