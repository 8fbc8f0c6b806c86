"""Helpers for work that numpy does faster than column expressions: sums of whole arrays over all rows, costly functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MERGING_TASKS = 8  # arrays that reach the driver, at most


def merged(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
           combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> np.ndarray:
    """One flat array for all ``rows``: ``partial`` makes one per partition, ``combine`` merges two.

    Each partition sends a single row with its array; a few tasks merge them, so the driver gets
    ``MERGING_TASKS`` arrays at most, however many partitions there are. ``partial`` also sees empty
    partitions and must then return what changes nothing when combined.
    """
    def packed(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for array in arrays:
            yield pa.RecordBatch.from_arrays([pa.array([array], type=pa.list_(pa.float64()))], names=["sums"])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        return [row.values.to_numpy(zero_copy_only=False) for batch in batches for row in batch.column(0)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = unpacked(batches)
        yield from packed([reduce(combine, found)] if found else [])

    sent = rows.mapInArrow(lambda batches: packed([partial(batches)]), "sums array<double>")
    return reduce(combine, unpacked(sent.repartition(MERGING_TASKS).mapInArrow(merge, sent.schema).toArrow().to_batches()))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """A batch of double columns as rows x columns; missing cells are NaN."""
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype("float64", copy=False)


def once(function):
    """``function``, a pandas UDF, evaluated a single time per row.

    A filter or join on a UDF's result otherwise moves below it with a copy of the call, so that every row
    passes through the function twice. Spark leaves calls in place that it must not repeat.
    """
    return function.asNondeterministic()
