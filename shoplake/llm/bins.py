"""Bin packing within a partition: best-fit decreasing, and a lower bound that can prove optimality."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in. Return zero-based bin IDs."""
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[tuple[int, int]] = []
    assignments, num_bins = [], 0
    for length in lengths[order].tolist():
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function maps sizes so that items that fit in a bin still fit, so the mapped
    total divided by the mapped capacity, rounded up, is a lower bound. This takes the maximum over
    the functions of Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001): the identity and the staircase functions u(k). Each is applied after dropping
    items below a threshold and rounding items above ``capacity - threshold`` up to a full bin.
    Uses integer arithmetic only.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(
            (
                large_item_counts
                + (medium_item_totals + mapped_capacity - 1) // mapped_capacity
            ).max()
        )

    def apply_staircase(k: int) -> np.ndarray:
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainders == 0, sizes * k, steps * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(apply_staircase(k), k * capacity)
            for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
        ),
    )


def repack_partial_bins(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack the items in partially filled bins, leaving full bins intact. Bin IDs are renumbered from 0."""
    in_partial_bin = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    new_bin_ids = bin_ids.copy()
    new_bin_ids[in_partial_bin] = (
        bin_ids.max() + 1 + best_fit_decreasing(lengths[in_partial_bin], capacity)
    )
    return np.unique(new_bin_ids, return_inverse=True)[1]


def compute_bin_offsets(lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items concatenated in input order."""
    order = np.argsort(bin_ids, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - starts[np.searchsorted(bin_ids[order], bin_ids[order])]
    return offsets
