"""Training in Spark tasks that start from the same weights; their changes are averaged.

A weight's change is the mean of its changes in all tasks, by how often each task used it.
So a weight that few tasks used learns as much as others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Of each kind of weights: how often each row was used (32-bit floats), and its change (16-bit floats).
CHANGES = "name string, used binary, change binary"


def changed(weights: dict[str, np.ndarray], rows: DataFrame, read: Callable) -> dict[str, np.ndarray]:
    """The weights after ``read`` saw all rows; it takes a task's batches and yields ``packed`` changes."""
    # Tasks merge changes before the driver gets them.
    merging = math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    changes = rows.mapInArrow(read, CHANGES).repartition(merging).mapInArrow(_merged, CHANGES)
    weights = dict(weights)
    for name, (_, change) in _means(changes.toArrow().to_batches()).items():
        weights[name] = weights[name] + change.reshape(weights[name].shape)
    return weights


def packed(changes: dict[str, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    used = [n.astype(np.float32).tobytes() for n, _ in changes.values()]
    change = [x.astype(np.float16).tobytes() for _, x in changes.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(changes)), pa.array(used, pa.binary()), pa.array(change, pa.binary())], ["name", "used", "change"])


def _means(batches: Iterator[pa.RecordBatch]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Uses of each row in all batches, and its mean change by uses."""
    sums = {}
    for batch in batches:
        for name, used, change in zip(*batch.columns, strict=True):
            used = np.frombuffer(used.as_buffer(), np.float32)
            change = np.frombuffer(change.as_buffer(), np.float16).reshape(len(used), -1) * used[:, None]
            before = sums.get(name.as_py(), (0, 0))
            sums[name.as_py()] = before[0] + used, before[1] + change
    return {name: (used, change / np.maximum(used, 1)[:, None]) for name, (used, change) in sums.items()}


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if means := _means(batches):
        yield packed(means)
