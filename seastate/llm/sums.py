"""Sums of whole-number vectors by group, added up first in each task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL = "group_id int, n long, total long, largest long, sums array<long>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column whose lists all have ``width`` whole numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


class Group:
    """What is known of one group: rows, the sum and maximum of their distances, their component sums."""

    def __init__(self) -> None:
        self.n, self.total, self.largest, self.sums = 0, 0, 0, {}

    def means(self) -> list[int]:
        """Component means, rounded down."""
        return [self.sums[at] // self.n for at in range(len(self.sums))]


def group_sums(rows: DataFrame, groups: int, width: int,
               read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]
               ) -> dict[int, Group]:
    """Sums of every group that occurs, of at most ``groups``.

    ``read`` turns a batch into group numbers, vectors and distances. A task
    sends one row for each group it met, and the driver receives
    ``groups * width`` rows at most. Sums are whole and exact.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, largest = (np.zeros(groups, np.int64) for _ in range(3))
        sums = np.zeros((groups, width), np.int64)
        for batch in batches:
            for group, vectors, distances in read(batch):
                n += np.bincount(group, minlength=groups)
                np.add.at(total, group, distances)
                np.maximum.at(largest, group, distances)
                for at in range(width):
                    sums[:, at] += np.bincount(group, vectors[:, at], groups).astype(np.int64)
        met = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met.astype(np.int32)), *(pa.array(x[met]) for x in (n, total, largest)),
             pa.array(list(sums[met]), pa.list_(pa.int64()))], ["group_id", "n", "total", "largest", "sums"])

    parts = rows.mapInArrow(add, _PARTIAL).select("group_id", "n", "total", "largest", F.posexplode("sums"))
    found: dict[int, Group] = {}
    for row in parts.groupBy("group_id", "pos").agg(F.sum("n"), F.sum("total"), F.max("largest"), F.sum("col")).collect():
        group = found.setdefault(row[0], Group())
        group.n, group.total, group.largest = row[2:5]
        group.sums[row[1]] = row[5]
    return found
