"""Vectorized union-find for computing connected components within a single task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the set of each `left` node with that of the corresponding `right` node.

    `roots` and the result both map each node to the smallest node in its set. Initialize with `np.arange`.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def stars(roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots: the minimal star-graph edges that keep each set connected."""
    non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return non_root_nodes, roots[non_root_nodes]


def align_batches_to_keys(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches that end on key boundaries. The input must be sorted by `key`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        if last_key_start := combined[key].index(combined[key][-1]).as_py():
            yield combined[:last_key_start]
        buffer = [combined[last_key_start:]]
    yield from buffer
