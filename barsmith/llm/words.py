"""Vectorized word splitting for a chunk of texts."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from barsmith.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a chunk of texts.

    Word i is ``vocabulary[ids[i]]`` and spans bytes ``starts[i]:stops[i]`` of its text.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        return self.vocabulary_hashes()[self.ids]

    def vocabulary_hashes(self) -> np.ndarray:
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))

    def stems(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` (at most 7) of each vocabulary word into an integer."""
        data, offsets = arrays.flatten_bytes(self.vocabulary)
        n_bits = 8 * np.minimum(np.diff(offsets), n_bytes).astype(np.uint64)
        return arrays.sliding_uint64_view(np.pad(data, (0, 8)))[offsets[:-1]] & (
            (1 << n_bits) - 1
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the ASCII ``separators`` and lowercase ASCII letters.

    ``separators`` must include the space character. Null texts produce no words.
    """
    data, text_offsets = arrays.flatten_bytes(texts)
    normalized = data.tobytes().translate(_build_translation_table(separators))
    # Insert a separator before each text and after the last so that words cannot span texts.
    padded_offsets = text_offsets + np.arange(len(text_offsets))
    in_word = np.insert(
        np.frombuffer(normalized, np.uint8) != SPACE, text_offsets, False
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = edges[0::2], edges[1::2]
    bounds = np.searchsorted(starts, padded_offsets)
    words = arrays.binary_array(
        normalized.translate(None, b" "), arrays.sizes_to_offsets(stops - starts)
    )
    encoded = words.dictionary_encode()
    text_starts = np.repeat(padded_offsets[:-1], np.diff(bounds))
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts - text_starts,
        stops - text_starts,
        bounds,
    )


@cache
def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if code in separators else code for code in range(256)).lower()
