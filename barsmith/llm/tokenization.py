"""SentencePiece encoding and decoding using the tokenizers library.

Unless the model has pieces that span word boundaries, a word's tokenization is independent of its
context. Each worker therefore caches encoded words and tokenizes only the cache misses, using
multiple threads.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from barsmith.llm import arrays
from barsmith.llm.frames import annotate, slice_by_size, prepare_workers
from barsmith.llm.piece_model import METASPACE, PieceType, PieceModel
from barsmith.llm.words import SPACE

CHUNK_BYTES = 2 * 2**20
REMEMBERED_WORD_BYTES = 2 * 2**20
WORDS_PER_SEQUENCE = 512
SEQUENCES_PER_CALL = 16
TOKENS_PER_DECODING = 2**20

# Serialized normalizer spec with no character map, dummy prefix or whitespace removal. Appending
# it to a model overrides those fields, so the model accepts already normalized words.
NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    docs: DataFrame, model_path: str, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` (without BOS/EOS tokens) and ``n_tokens``.

    ``verify`` adds two checks: ``parity`` is true if the sentencepiece library produces the same
    normalized text and per-word ids, and ``round_trip`` is true if the ids decode to the original
    text. ``threads`` is the thread count per task. ``model_path`` is read only on the driver.

    Null and empty texts produce no tokens, and long texts are never truncated. Special-token
    strings such as ``<s>`` are treated as plain text. Rows are encoded independently.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_chunk(texts: pa.Array) -> Sequence:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        return _get_codec(broadcast_model.value, verify).encode(texts)

    verify_fields = ", parity boolean, round_trip boolean" if verify else ""
    added_schema = f"token_ids array<int>, n_tokens bigint{verify_fields}"
    return annotate(docs, encode_chunk, added_schema, chunk_bytes=CHUNK_BYTES)


def decode(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    A null array decodes to an empty string. Control tokens are dropped, invalid UTF-8 bytes become
    U+FFFD, and null or out-of-vocabulary ids decode as the unknown piece. The metaspace character
    decodes to a space, matching the sentencepiece library.
    """
    broadcast_model = _broadcast_model(rows.sparkSession, model_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(broadcast_model.value, verify=False)
        for batch in batches:
            token_counts = batch.value_lengths().fill_null(0).to_numpy()
            slices = slice_by_size(token_counts, TOKENS_PER_DECODING)
            yield pa.concat_arrays(
                [codec.decode(batch[row_slice]) for row_slice in slices]
            )

    prepare_workers(rows.sparkSession)
    return rows.withColumn("decoded", decode_udf("token_ids"))


class PieceCodec:
    """Encodes and decodes Arrow arrays using a serialized SentencePiece model."""

    def __init__(self, serialized: bytes, verify: bool):
        self._serialized = serialized
        self._verify = verify
        self._model = PieceModel.parse(serialized)
        self._normalizer, self._tokenizer = (
            self._model.normalizer(),
            self._model.tokenizer(),
        )
        word_boundary = re.compile(f"[^{METASPACE}]{METASPACE}")
        self._by_words = not any(
            word_boundary.search(piece.text) for piece in self._model.pieces
        )
        self._remembered = self._entries(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> list:
        """Return token ids and counts, plus parity and round-trip flags if ``verify`` is set."""
        texts = texts.fill_null("")
        normalized = self._normalized(texts)
        words, text_offsets = self._words(normalized)
        ids, is_mismatch = self._look_up(words).columns
        token_offsets = ids.offsets.to_numpy()[text_offsets]
        columns = [
            pa.ListArray.from_arrays(token_offsets, ids.values),
            np.diff(token_offsets),
        ]
        if self._verify:
            ids_match = np.diff(arrays.sizes_to_offsets(is_mismatch)[text_offsets]) == 0
            columns.append(
                pc.and_(self._normalized_alike(texts, normalized), ids_match)
            )
            columns.append(pc.equal(self.decode(columns[0]), texts))
        return columns

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        offsets = arrays.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        pieces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        texts = []
        for row, text_bytes in enumerate(pc.binary_join(pieces, b"").to_pylist()):
            try:
                text = text_bytes.decode()
            except UnicodeDecodeError:
                text = self._tokenizer.decode(
                    ids[offsets[row] : offsets[row + 1]].tolist()
                )
            texts.append(
                text.removeprefix(" ") if self._model.add_dummy_prefix else text
            )
        return pa.array(texts, pa.string())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, using spaces in place of metaspace characters."""
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), texts.type
            )
        if self._model.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, METASPACE, " ")

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including their leading spaces, and each text's offsets into them."""
        data, text_offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, word_offsets).view(pa.large_string())
        return words, np.searchsorted(word_offsets, text_offsets)

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return ``ids`` and ``differs`` for each word, encoding only the cache misses.

        The size-limited cache keeps the first words seen, which tend to include the common ones.
        """
        n_cached = self._remembered.num_rows
        encoded = pa.concat_arrays(
            [self._remembered["word"], words]
        ).dictionary_encode()
        entries = pa.concat_batches(
            [self._remembered, self._entries(encoded.dictionary[n_cached:])]
        )
        end_offsets = arrays.flatten_bytes(encoded.dictionary)[1][1:]
        self._remembered = entries[
            : np.searchsorted(end_offsets, REMEMBERED_WORD_BYTES)
        ]
        return entries.select(["ids", "differs"]).take(encoded.indices[n_cached:])

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = self._encode_words(word_list)
        differs = (
            self._mismatches(word_list, ids)
            if self._verify
            else np.zeros(len(words), bool)
        )
        return pa.record_batch({"word": words, "ids": ids, "differs": differs})

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, token_counts = [], [np.zeros(0, np.int64)]
        for batch in _split_into_batches(
            _split_into_batches(words, WORDS_PER_SEQUENCE), SEQUENCES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch(batch, is_pretokenized=True)
            for sequence, encoding in zip(batch, encodings, strict=True):
                ids.append(encoding.ids)
                token_counts.append(
                    np.bincount(encoding.word_ids, minlength=len(sequence))
                )
        offsets = arrays.sizes_to_offsets(np.concatenate(token_counts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32)
        )

    def _mismatches(self, words: list[str], token_ids: pa.ListArray) -> np.ndarray:
        expected = self._word_processor.encode(words, num_threads=1) if words else []
        if token_ids.equals(pa.array(expected, token_ids.type)):
            return np.zeros(len(words), bool)
        return np.array(
            [a != b for a, b in zip(token_ids.to_pylist(), expected, strict=True)]
        )

    def _normalized_alike(self, texts: pa.Array, normalized: pa.Array) -> pa.Array:
        reference_texts = map(self._processor.normalize, texts.to_pylist())
        expected = [text.replace(METASPACE, " ") for text in reference_texts]
        return pc.equal(normalized, pa.array(expected, normalized.type))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + NO_NORMALIZATION)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface form of each token id, as bytes since a byte piece may not be valid UTF-8."""
        surfaces = [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == PieceType.BYTE
                else self._tokenizer.decode([token_id]).encode()
            )
            for token_id, piece in enumerate(self._model.pieces)
        ]
        return pa.array(surfaces, pa.binary())


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the serialized model, validating it first so a bad file fails on the driver."""
    with open(path, "rb") as file:
        serialized = file.read()
    PieceModel.parse(serialized)
    return spark.sparkContext.broadcast(serialized)


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes, verify: bool) -> PieceCodec:
    return PieceCodec(serialized, verify)


def _split_into_batches(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(0, len(items), size)]
