"""Vectorized galloping intersection (Bentley and Yao 1976) of many pairs of sorted lists.

Each value of a pair's shorter list is looked up in the longer one: the stride doubles from the previous search position
until it overshoots, then a binary search narrows the range. A search is thus logarithmic in the distance it covers.
The shorter lists are split into lanes that advance in lockstep, so one long pair is as fast as many short ones.
"""

import numpy as np

from tickerloom.llm.batches import concat_ranges

LANE_VALUES = 64


def galloping_search(
    values: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each target, return the lowest index from ``first`` to ``last`` with a value >= it. One must exist."""
    low, high, stride = first.copy(), first.copy(), 1
    galloping = np.flatnonzero(values[high] < targets)
    while len(galloping):
        previous_high = high[galloping]
        next_high = np.minimum(previous_high + stride, last[galloping])
        low[galloping], high[galloping] = previous_high + 1, next_high
        galloping = galloping[values[next_high] < targets[galloping]]
        stride = 2 * stride

    bisecting = np.flatnonzero(low < high)
    while len(bisecting):
        middle = (low[bisecting] + high[bisecting]) // 2
        is_below = values[middle] < targets[bisecting]
        low[bisecting[is_below]], high[bisecting[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        bisecting = bisecting[low[bisecting] < high[bisecting]]
    return high


def intersect_sorted(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each value of ``left``, return the count of ``right`` values <= it and whether it occurs in ``right``.

    Both arrays must be strictly increasing. The offsets split them into pairs of lists, which must either end in the
    same value or both be empty.
    """
    values = np.concatenate([left, right])
    bounds = np.stack([left_offsets, right_offsets + len(left)])
    pairs = np.arange(len(left_offsets) - 1)
    shorter = np.diff(bounds).argmin(axis=0)
    lane_counts = -(-np.diff(bounds)[shorter, pairs] // LANE_VALUES)
    pairs = np.repeat(pairs, lane_counts)
    shorter = np.repeat(shorter, lane_counts)
    probe_idx = bounds[shorter, pairs] + LANE_VALUES * concat_ranges(0, lane_counts)
    probe_end = bounds[shorter, pairs + 1]
    search_idx = bounds[1 - shorter, pairs]
    search_last = bounds[1 - shorter, pairs + 1] - 1

    ranks = np.zeros(len(left), np.int64)
    is_common = np.zeros(len(left), bool)
    for _ in range(LANE_VALUES):
        targets = values[probe_idx]
        search_idx = galloping_search(values, targets, search_idx, search_last)
        left_idx = np.minimum(probe_idx, search_idx)
        right_idx = np.maximum(probe_idx, search_idx)
        np.maximum.at(
            ranks,
            left_idx,
            right_idx - len(left) + (values[right_idx] <= values[left_idx]),
        )
        is_match = values[search_idx] == targets
        is_common[left_idx[is_match]] = True
        probe_idx = probe_idx + 1
        search_idx = search_idx + is_match
        if not (active := probe_idx < probe_end).all():
            probe_idx = probe_idx[active]
            probe_end = probe_end[active]
            search_idx = search_idx[active]
            search_last = search_last[active]
    return np.maximum.accumulate(ranks), is_common
