"""Best-fit decreasing bin packing for a single partition, and lower bounds on the bin count."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in; return bin ids and offsets."""
    bins_by_free_space = defaultdict(list)
    # Bit r of the mask is set when some bin has exactly r units of free space.
    free_space_mask, num_bins, assignments = 0, 0, []
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    bin_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
    return bin_ids, offsets


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    ``counts[n]`` is the number of items of length ``n``, from 0 up to the bin capacity.

    A dual-feasible function transforms lengths so that any items that fit in a bin still do, so
    the transformed total divided by the transformed capacity is a lower bound. This uses the
    functions of Fekete and Schepers (2001): drop items shorter than a threshold, count items longer
    than ``capacity - threshold`` as full bins, and either keep the remaining lengths or round them
    with a step function.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    steps = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    quotient, remainder = np.divmod((steps + 1) * lengths, capacity)
    values = np.vstack(
        [lengths, np.where(remainder == 0, steps * lengths, quotient * capacity)]
    )
    scaled_capacities = values[:, -1:]
    threshold = np.arange(1, (capacity + 1) // 2 + 1)
    cumulative_values = np.cumsum(values * counts, axis=1)
    cumulative_counts = np.cumsum(counts)
    medium_total = (
        cumulative_values[:, capacity - threshold] - cumulative_values[:, threshold - 1]
    )
    large_count = cumulative_counts[-1] - cumulative_counts[capacity - threshold]
    return int((large_count - (-medium_total // scaled_capacities)).max())
