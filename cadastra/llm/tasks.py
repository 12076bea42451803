"""Python functions over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cadastra.session import ship_library

#: Rows and bytes of text that a function handles at a time; a longer text comes alone.
ROWS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 20


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """DataFrame.mapInArrow with this package at hand."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str, rows: int = ROWS_AT_ONCE, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in slices that bound a task's memory, whatever the length of the texts in `column`."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        until = min(max(at + 1, int(np.searchsorted(ends, before + size, "right"))), at + rows)
        yield batch.slice(at, until - at)
        at = until
