"""Find long repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension (Beller, Gog,
Ohlebusch and Schnattinger, "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler
Transform", 2013). LCP values are found in increasing order, so the search can stop at the minimum
repeat length: all remaining values are at least that large. The block is treated as a cyclic
string, so no end sentinel is needed.
"""

import numpy as np

from mobility.llm.batches import run_start_mask, ranges


def find_repeat_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions that start a ``length``-byte substring occurring at least twice.

    ``weights`` is the number of occurrences each position represents. Zero-weight positions are
    never marked as repeated.
    """
    return find_repeat_and_first_starts(data, weights, length)[0]


def find_repeat_and_first_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``find_repeat_starts`` mask and a mask of each substring's first occurrence.

    Zero-weight positions do not count as occurrences.
    """
    suffix_array = build_cyclic_suffix_array(data, length)
    lcp = build_lcp_array(data[suffix_array - 1], length)
    has_weight = weights[suffix_array] > 0
    positions = suffix_array[has_weight]
    substring_ids = np.cumsum(lcp < length)[has_weight]
    is_repeated, is_first = np.zeros((2, len(data)), bool)
    is_repeated[positions] = (np.bincount(substring_ids, weights[positions]) > 1)[
        substring_ids
    ]
    is_first[
        np.minimum.reduceat(positions, np.flatnonzero(run_start_mask(substring_ids)))
    ] = True
    return is_repeated, is_first


def build_cyclic_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorting on at least ``depth`` bytes.

    Tie order does not affect backward search for strings up to that length.
    """
    size = len(data)
    index_bits = size.bit_length()
    positions = np.arange(size)
    ranks = (np.cumsum(np.bincount(data) > 0) - 1)[data]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - index_bits) // rank_bits, 2)
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_length)
        prefix_length *= ranks_per_key
        if ranks_per_key * rank_bits + index_bits <= 63:
            # Sorting keys with positions packed in is several times faster than an argsort.
            keys <<= index_bits
            keys |= positions
            keys.sort()
            suffix_array = keys & ((1 << index_bits) - 1)
            keys >>= index_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        is_new_key = run_start_mask(keys)
        if prefix_length >= depth or is_new_key.all():
            return suffix_array
        is_new_key[0] = False
        ranks[suffix_array] = np.cumsum(is_new_key)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each row's common prefix length with the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval. If no shorter prefix's interval ends at the same
    boundary, the LCP there is the prefix length minus one. Only those intervals are extended,
    so each row boundary is visited once.
    """
    size = len(bwt)
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        starts, ends = run_length_bwt.extend(starts, ends)
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


class _RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        is_run_start = run_start_mask(bwt)
        self.run_of = np.cumsum(is_run_start) - 1
        self.start = np.flatnonzero(is_run_start)
        self.end = np.append(self.start[1:], size)

        run_order = np.argsort(bwt[self.start], kind="stable")
        start = self.start[run_order]
        end = self.end[run_order]
        is_first_run = run_start_mask(bwt[start])
        self.shift, self.previous_end, self.next_start = np.empty(
            (3, len(start)), np.int64
        )
        # LF mapping: prepending a row's BWT byte maps it to ``row + shift``.
        self.shift[run_order] = np.cumsum(end - start) - end
        self.previous_end[run_order] = np.where(is_first_run, 0, np.roll(end, 1))
        self.next_start[run_order] = np.where(
            np.roll(is_first_run, -1), size, np.roll(start, -1)
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backwards by every byte that occurs in them.

        A byte's first run in an interval gives the new start, and its last run gives the new end.
        """
        start_runs = self.run_of[starts]
        run_counts = self.run_of[ends - 1] - start_runs + 1
        runs = ranges(start_runs, run_counts)
        starts = np.repeat(starts, run_counts)
        ends = np.repeat(ends, run_counts)
        first_idx = np.flatnonzero(self.previous_end[runs] <= starts)
        last_idx = np.flatnonzero(self.next_start[runs] >= ends)
        first_runs = runs[first_idx]
        last_runs = runs[last_idx]
        return (
            np.sort(
                np.maximum(self.start[first_runs], starts[first_idx])
                + self.shift[first_runs]
            ),
            np.sort(
                np.minimum(self.end[last_runs], ends[last_idx]) + self.shift[last_runs]
            ),
        )
