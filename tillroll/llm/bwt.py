"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

A BWT lists the byte preceding each sorted rotation (row) of a text. Merging BWTs means finding how their rows
interleave (Holt and McMillan, 2014). Each pass refines the interleave using longer prefixes and skips resolved rows.
The pass that first separates two adjacent rows gives their longest common prefix (LCP) length (Egidi and Manzini,
2017). This implementation uses prefix doubling instead of extending by one byte per pass.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.text import offsets


class MergedBWT(NamedTuple):
    """Result of a BWT merge. Row indices refer to the concatenation of the input transforms."""

    order: np.ndarray  # row indices in merged order
    common: (
        np.ndarray
    )  # LCP length with the previous row: the full depth, or more than half the true length
    successors: (
        np.ndarray
    )  # for each row, the index of the row that starts one byte later


def transform(text: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of a shard's bytes and the row indices of the rotations starting at `positions`."""
    size = len(text)
    prefixes = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=1).astype(
        np.uint64
    )
    order, _ = _refine_sort_order(
        prefixes, 8, size, lambda starts, shift: (starts + shift) % size, np.argsort
    )
    ranks = np.empty(size, np.int32)
    ranks[order] = np.arange(size, dtype=np.int32)
    return text[order - 1], ranks[positions]


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Interleave the rows of several BWTs by their first `depth` bytes, without needing the original texts.

    Each BWT's rows are already sorted, so a pass only merges sorted runs and never re-sorts suffixes.
    Common prefixes shorter than eight bytes are reported as 0.
    """
    starts = offsets([len(bwt) for bwt in transforms])
    successors = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + start
            for bwt, start in zip(transforms, starts)
        ]
    )
    jumps = [successors]
    while 1 << len(jumps) < max(depth, 8):
        jumps.append(jumps[-1][jumps[-1]])

    def advance(rows: np.ndarray, shift: int) -> np.ndarray:
        for power, jump in enumerate(jumps):
            rows = jump[rows] if shift >> power & 1 else rows
        return rows

    prefixes = np.concatenate(transforms)[successors]
    for jump, dtype in zip(jumps, (np.uint16, np.uint32, np.uint64)):
        prefixes = (
            prefixes.astype(dtype) << dtype(8 * prefixes.itemsize) | prefixes[jump]
        )
    prefix_len = min(depth, 8)
    return MergedBWT(
        *_refine_sort_order(
            prefixes >> np.uint64(64 - 8 * prefix_len),
            prefix_len,
            depth,
            advance,
            _merge_runs,
        ),
        successors
    )


def _merge_runs(keys: np.ndarray) -> np.ndarray:
    """Return the indices that merge concatenated sorted runs. NumPy's stable sort detects and merges the runs."""
    return np.argsort(keys, kind="stable")


def _refine_sort_order(
    prefixes: np.ndarray,
    prefix_len: int,
    depth: int,
    advance: Callable[[np.ndarray, int], np.ndarray],
    argsort: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings by their first `depth` bytes using prefix doubling, and return the order and LCP lengths.

    `prefixes` holds the first `prefix_len` bytes of each string, and `advance` finds the strings that start a given
    number of bytes later. Strings with equal prefixes form a bucket whose rank is its first sorted position. A
    string's next bytes are the prefix of a later string, so each pass splits buckets by those later strings' ranks.
    """
    size = len(prefixes)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int32)
    unresolved = positions = np.arange(size)
    keys = prefixes
    while True:
        permutation = argsort(keys)
        keys = keys[permutation]
        string_ids = unresolved[permutation]
        equals_previous = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        order[positions] = string_ids
        ranks[string_ids] = np.maximum.accumulate(positions * ~equals_previous[:-1])
        lcp[positions[equals_previous[:-1]]] = prefix_len
        is_tied = equals_previous[:-1] | equals_previous[1:]
        if prefix_len >= depth or not is_tied.any():
            return order, lcp
        is_unresolved = np.empty(len(is_tied), bool)
        is_unresolved[permutation] = is_tied
        unresolved = unresolved[is_unresolved]
        positions = positions[is_tied]
        shift = min(prefix_len, depth - prefix_len)
        keys = ranks[unresolved] * size + ranks[advance(unresolved, shift)]
        prefix_len += shift
