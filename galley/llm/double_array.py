"""A double-array trie (Aoe 1989) for vectorized prefix matching at many text positions."""

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np

_ROOT, _NONE, _BYTE_VALUES = 0, -1, 256


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    Byte `b` transitions from node `n` to node `base[n] + b` if `check[base[n] + b] == n`.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        # Reserve the first slots so that no base is negative.
        occupied = bytearray(b"\1" * _BYTE_VALUES)
        stack = [(_ROOT, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if branches:
                base[node] = _allocate_base(occupied, list(branches))
            for byte, group in branches.items():
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, group))
        size = len(occupied) + _BYTE_VALUES
        self.base = _to_dense(base, size, 0)
        self.check = _to_dense(check, size, _NONE)
        self.value = _to_dense(value, size, _NONE)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys that begin at one of `starts` and end at or before the corresponding limit.

        The result has one column per match and three rows: start, end and value.
        """
        match_batches = [np.empty((3, 0), np.int64)]
        nodes, ends = np.full(len(starts), _ROOT), starts
        while len(nodes):
            children = self.base[nodes] + data[ends]
            has_transition = self.check[children] == nodes
            ends = ends + 1
            is_terminal = has_transition & (self.value[children] != _NONE)
            match_batches.append(
                np.stack(
                    [
                        starts[is_terminal],
                        ends[is_terminal],
                        self.value[children[is_terminal]],
                    ]
                )
            )
            active = np.flatnonzero(has_transition & (ends < limits))
            nodes = children[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
        return np.concatenate(match_batches, axis=1)


def _allocate_base(occupied: bytearray, labels: Sequence[int]) -> int:
    """Return the lowest base with free slots for all `labels` (sorted ascending), and mark those slots occupied."""
    slot = -1
    while True:
        slot = occupied.find(0, slot + 1)
        slot = len(occupied) if slot < 0 else slot
        occupied.extend(bytes(max(0, slot + _BYTE_VALUES - len(occupied))))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base


def _to_dense(sparse: Mapping[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(sparse)] = list(sparse.values())
    return array
