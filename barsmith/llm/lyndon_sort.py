"""Suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase processes suffix groups in descending order and appends each group's prefix to the
suffixes referenced by its previous-smaller pointers, until each group contains the suffixes with
the same longest Lyndon prefix. The second phase processes the groups in ascending order and induces
the order within each from already sorted suffixes. It needs no lexicographic naming or recursion.

The groups of one text must be processed sequentially, so the sort is vectorised across texts: each
NumPy step handles the current group of every text.
"""

from typing import NamedTuple

import numpy as np

from barsmith.llm.arrays import change_mask, concat_ranges, find_runs

ALPHABET_SIZE = 257
PAIR_SHIFT_BITS = 32


class _SuffixBatch(NamedTuple):
    """Suffixes made up of repeats of their group's prefix, followed by the suffix in ``rests``.

    ``classes`` orders them by group, then by repeat count. ``slots`` lists the suffix array
    positions that the batch occupies.
    """

    suffixes: np.ndarray
    classes: np.ndarray
    rests: np.ndarray
    slots: np.ndarray


class _SuffixGroups:
    """Suffix groups, each covering a range of suffix array slots and identified by its first slot.

    Members are stored in an append-only log, in text order. Moving a suffix to another group leaves
    a stale entry, which is skipped when the old group is processed.
    """

    def __init__(self, first_symbols: np.ndarray):
        size = len(first_symbols)
        self.group_of, self.stop, self.ending_at, self.log_start, self.log_size = (
            np.empty((5, size + 1), np.int32)
        )
        self.log = np.empty(2 * size, np.int32)
        self.logged = 0
        entries = np.sort(_pack_pair(first_symbols, np.arange(size)))
        run_starts, sizes = find_runs(change_mask(entries >> PAIR_SHIFT_BITS))
        self._open(run_starts, entries & (2**PAIR_SHIFT_BITS - 1), run_starts, sizes)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes currently in ``groups`` and the group id of each."""
        sizes = self.log_size[groups]
        suffixes = self.log[concat_ranges(self.log_start[groups], sizes)]
        group_ids = groups.repeat(sizes)
        is_current = self.group_of.take(suffixes) == group_ids
        return suffixes[is_current], group_ids[is_current]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split suffixes into new groups just after their old ones, by ascending repeat count."""
        keys = _pack_pair(self.group_of.take(suffixes), repeat_counts)
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = find_runs(change_mask(keys))
        source_groups = keys[run_starts] >> PAIR_SHIFT_BITS
        source_starts, n_new_groups = find_runs(change_mask(source_groups))
        old_groups = source_groups[source_starts]
        split_points = self.stop[old_groups] - np.add.reduceat(sizes, source_starts)
        self.stop[old_groups] = split_points
        is_nonempty = split_points > old_groups
        self.ending_at[split_points[is_nonempty]] = old_groups[is_nonempty]
        self._open(
            (split_points - run_starts[source_starts]).repeat(n_new_groups)
            + run_starts,
            suffixes[order],
            run_starts,
            sizes,
        )

    def _open(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.stop[groups] = groups + sizes
        self.ending_at[groups + sizes] = groups
        self.group_of[suffixes] = groups.repeat(sizes)
        self.log_start[groups], self.log_size[groups] = self.logged + run_starts, sizes
        self.log[self.logged : self.logged + len(suffixes)] = suffixes
        self.logged += len(suffixes)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``.

    The arrays are concatenated at the same offsets as the texts. Entries are positions in ``data``.
    """
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    text_indices = np.cumsum(symbols == 0, dtype=np.int32) - 1
    batches = _group_by_lyndon_prefix(
        _SuffixGroups(text_indices * ALPHABET_SIZE + symbols), sentinels
    )
    slots = np.delete(
        _order_within_groups(batches, len(symbols)) - text_indices - 1, sentinels
    )
    result = np.empty(len(data), np.int64)
    result[slots] = np.arange(len(data))
    return result


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_SuffixBatch]:
    # Unprocessed suffixes form a linked list. All of them are smaller than the current group, so
    # after skipping its members, the left neighbour is the previous smaller suffix.
    positions = np.arange(sentinels[-1] + 1, dtype=np.int32)
    left, right = positions - 1, positions + 1
    cursors = sentinels[1:]
    lower_bounds = sentinels[:-1] + 1
    batches = []
    while (is_active := cursors > lower_bounds).any():
        stops = cursors[is_active]
        lower_bounds = lower_bounds[is_active]
        cursors = groups.ending_at[stops]
        suffixes, group_ids = groups.members(cursors)

        neighbours = left.take(suffixes)
        run_starts, run_lengths = find_runs(
            np.append(True, neighbours[1:] != suffixes[:-1])
        )
        run_ends = run_starts + run_lengths - 1
        previous_smaller = neighbours[run_starts]
        next_smaller = right[suffixes[run_ends]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        groups.promote(previous_smaller, run_lengths)

        classes = (
            group_ids
            + positions[run_ends].repeat(run_lengths)
            - positions[: len(suffixes)]
        )
        slots = concat_ranges(cursors, stops - cursors)
        batches.append(
            _SuffixBatch(suffixes, classes, next_smaller.repeat(run_lengths), slots)
        )
    return batches


def _order_within_groups(batches: list[_SuffixBatch], size: int) -> np.ndarray:
    ranks = np.zeros(size, np.int32)
    for suffixes, classes, tails, slots in reversed(batches):
        ranks[
            suffixes[_pack_pair(classes, ranks.take(tails)).argsort(kind="stable")]
        ] = slots
    return ranks


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << PAIR_SHIFT_BITS | low
