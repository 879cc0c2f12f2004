"""Circulant MinHash signatures of word shingles, and exact Jaccard clustering of small batches.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", ICML 2022. An
initial permutation randomises the shingles; signature value k is their minimum under a second
permutation circularly shifted by k. All shifts of one shingle are contiguous in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from barsmith.llm import arrays
from barsmith.llm.words import Words, split_words

UNIVERSE_BITS = 22
SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band (a false negative) with a
    probability of about 3 in 100 million; at a similarity of 0.8 it is below 1 in 100 billion.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 64
    rows_per_band: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(texts)
        columns, offsets = self._shingles(words, words.hashes())
        hashes = _combine_hashes(columns)
        sorted_hashes = (
            np.sort(hashes[start:stop]) for start, stop in pairwise(offsets)
        )
        return [shingles[arrays.change_mask(shingles)] for shingles in sorted_hashes]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the ``bands * rows_per_band`` signature values of a set of shingle hashes."""
        initial_permutation, shifts = permutations(
            self.seed, self.bands * self.rows_per_band
        )
        positions = initial_permutation[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        min_hashes = np.full(shifts.shape[1], 2**UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                shifts[positions[start : start + SHINGLES_PER_STEP]].min(0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> Sequence:
        """Return each text's shingle set size, 128-bit set digest and one bucket key per band."""
        shingle_sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        band_indices = np.tile(
            np.arange(self.bands, dtype=np.uint64), len(shingle_sets)
        )
        bucket_keys = _combine_hashes(
            [band_indices, *signatures.reshape(-1, self.rows_per_band).T]
        ).view(np.int64)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets],
            pa.FixedSizeListArray.from_arrays(bucket_keys, self.bands),
        ]

    def classes(self, texts: pa.Array) -> np.ndarray:
        """Label each text in a small batch with the lowest index in its connected component.

        Two texts share an edge if their exact Jaccard similarity meets the threshold.
        """
        intersection = self._overlaps(texts)
        sizes = intersection.diagonal()
        union = sizes + sizes[:, None] - intersection
        adjacency = (100 * intersection >= self.threshold_percent * union) & (
            intersection > 0
        )
        labels = np.arange(len(texts))
        while True:
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            if np.array_equal(min_labels, labels):
                return labels
            labels = min_labels[min_labels]

    def _overlaps(self, texts: pa.Array) -> np.ndarray:
        """Return pairwise intersection sizes of full shingle sets, comparing words, not hashes."""
        words = split_words(texts)
        columns, offsets = self._shingles(words, words.ids + 1)
        word_ids = np.column_stack(columns)
        byte_offsets = (
            np.arange(len(word_ids) + 1) * word_ids.itemsize * self.shingle_words
        )
        codes = (
            arrays.binary_array(word_ids.ravel(), byte_offsets)
            .dictionary_encode()
            .indices
        )
        entries = np.sort(
            codes.to_numpy().astype(np.int64) * len(texts)
            + arrays.offsets_to_row_indices(offsets)
        )
        shingle_ids, text_indices = np.divmod(
            entries[arrays.change_mask(entries)], len(texts)
        )

        is_shared = np.bincount(shingle_ids) > 1
        is_shared_entry = is_shared[shingle_ids]
        incidence = np.zeros((len(texts), is_shared.sum()))
        incidence[
            text_indices[is_shared_entry],
            np.cumsum(is_shared)[shingle_ids[is_shared_entry]] - 1,
        ] = 1
        intersection = (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection, np.bincount(text_indices, minlength=len(texts)))
        return intersection

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one column of ``values`` per word position in a shingle, plus per-text offsets.

        Texts shorter than one shingle are zero-padded.
        """
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        text_ends = words.bounds[1:].repeat(counts)
        columns = [
            values.take(starts + position, mode="clip")
            * (starts + position < text_ends)
            for position in range(self.shingle_words)
        ]
        return columns, arrays.sizes_to_offsets(counts)


@lru_cache(maxsize=1)
def permutations(seed: int, n_shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second whose column k is shifted by k."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(2**UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: n_shifts - 1]), n_shifts
    )


def _combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = arrays.mix64(hashes + column)
    return hashes
