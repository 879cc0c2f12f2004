"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, FOCS 2000).

Stores the Burrows-Wheeler transform in a wavelet tree and samples every ``SAMPLE_STEP``-th suffix
position. All methods are vectorized over arrays of queries.
"""

import numpy as np

from barsmith.llm.arrays import change_mask

SAMPLE_STEP = 16
SENTINEL = 0


class BitVector:
    """A packed bit vector with a cumulative popcount per word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        blocks = positions >> 6
        return self._ones_before[blocks] + np.bitwise_count(
            self._words[blocks] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, in which all left children come first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((BitVector(bits), len(left)))
            symbols = np.concatenate([left, right])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the rank at each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, n_left) in enumerate(self._levels):
            is_right = bits.get(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(is_right, n_left + ranks, positions - ranks)
        return positions


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, SENTINEL).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrase i is the ``sizes[i]`` symbols before ``stops[i]``. Symbols below 1 never match.
        """
        ranges = np.repeat([[0], [self._size]], len(stops), axis=1)
        for step in range(sizes.max(initial=0)):
            active = np.flatnonzero((ranges[0] < ranges[1]) & (step < sizes))
            query_symbols = symbols[stops[active] - 1 - step]
            is_valid = (query_symbols > SENTINEL) & (query_symbols <= self._largest)
            ranges[:, active] = (
                self._transform.descend(ranges[:, active], query_symbols) * is_valid
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.descend(rows[~sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol of ``text`` must be unique.

    The first pass compares as many symbols as fit in one integer; later passes only re-sort ties.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys = keys << symbol_bits | padded[step : step + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    pending = np.arange(size)
    while len(pending):
        order = keys.argsort()
        suffixes[pending] = sorted_suffixes = suffixes[pending[order]]
        is_run_start = change_mask(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(pending * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        pending = pending[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_len]
        prefix_len *= 2
    return suffixes
