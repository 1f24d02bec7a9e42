"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward
search (Beller et al., 2013). Only values below a threshold are needed, so the search stops there.
"""

import numpy as np

from tillcast.llm.arrays import concat_ranges, run_boundaries


def window_equivalence_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per position, equal exactly when the ``length``-byte windows match.

    The data is treated as cyclic. No separators are needed, provided the caller ignores
    windows that extend past the end of a document.
    """
    suffix_array = sort_rotations(data, length)
    class_ids = np.empty(len(data), np.int64)
    class_ids[suffix_array] = np.cumsum(
        compute_lcp_array(data[suffix_array - 1], length) < length
    )
    return class_ids


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array, sorted by at least the first ``depth`` bytes.

    Each pass packs as many consecutive substring ranks as fit into one sort key. Backward search
    for strings of up to ``depth`` bytes does not depend on the order beyond that depth.
    """
    ranks = data.astype(np.uint64)
    prefix_len = 1
    max_rank = 255
    while True:
        bits = max(max_rank.bit_length(), 8)
        keys = ranks.copy()
        for step in range(1, 64 // bits):
            keys <<= bits
            keys |= np.roll(ranks, -step * prefix_len)
        prefix_len *= 64 // bits
        order = np.argsort(keys)
        if prefix_len >= depth:
            return order
        sizes = np.diff(run_boundaries(keys[order]))
        ranks[order], max_rank = (
            np.arange(len(sizes), dtype=np.uint64).repeat(sizes),
            len(sizes) - 1,
        )


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted rotation with its predecessor, capped at ``limit``.

    Rotations that share a prefix of ``length + 1`` bytes form an interval. If no shorter prefix's
    interval has the same end, the LCP across that boundary is exactly ``length``. Only these
    intervals are extended, so their total count is less than the number of rotations.
    """
    runs = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for length in range(limit):
        starts, ends = runs.extend(starts, ends)
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT, which lets backward search process a whole run in one step."""

    def __init__(self, bwt: np.ndarray):
        self.bounds = run_boundaries(bwt)
        sizes = np.diff(self.bounds)
        symbols = bwt[self.bounds[:-1]]
        self.run_at = np.arange(len(sizes)).repeat(sizes)
        order = np.argsort(symbols, kind="stable")
        # LF mapping: a row plus its run's shift is the row of the rotation one byte earlier.
        self.shift = np.empty_like(sizes)
        self.shift[order] = np.cumsum(sizes[order]) - self.bounds[order + 1]
        same_symbol = symbols[order[1:]] == symbols[order[:-1]]
        prev_runs = order[:-1][same_symbol]
        next_runs = order[1:][same_symbol]
        self.previous_alike = np.full(len(sizes), -1)
        self.next_alike = np.full(len(sizes), len(sizes))
        self.previous_alike[next_runs], self.next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-byte left extensions of the given intervals."""
        first_run = self.run_at[starts]
        last_run = self.run_at[ends - 1]
        counts = last_run - first_run + 1
        run_ids = concat_ranges(first_run, counts)
        interval_ids = np.arange(len(starts)).repeat(counts)
        first_idx = np.flatnonzero(
            self.previous_alike[run_ids] < first_run[interval_ids]
        )
        last_idx = np.flatnonzero(self.next_alike[run_ids] > last_run[interval_ids])
        first = run_ids[first_idx]
        last = run_ids[last_idx]
        starts = (
            np.maximum(self.bounds[first], starts[interval_ids[first_idx]])
            + self.shift[first]
        )
        ends = (
            np.minimum(self.bounds[last + 1], ends[interval_ids[last_idx]])
            + self.shift[last]
        )
        # The new intervals are disjoint, so sorting pairs each start with its end.
        return np.sort(starts), np.sort(ends)
