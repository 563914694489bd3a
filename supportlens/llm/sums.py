"""Sums of fixed-size arrays over all partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_partitions(
    rows: DataFrame, partial: Callable[[Iterable[pa.RecordBatch]], np.ndarray]
) -> np.ndarray | None:
    """Add up what ``partial`` returns for each partition, in a tree of tasks.

    The array's size must not depend on the data; the driver gets a few arrays
    of that size. None if there is no partition.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ascontiguousarray(partial(batches), dtype=np.float64)
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    arrays = rows.mapInArrow(emit, "total binary").rdd.map(lambda r: np.frombuffer(r[0]))
    return arrays.treeReduce(np.add, depth=2) if arrays.getNumPartitions() else None
