"""Find and remove benchmark passages using one FM-index per shard of training text.

The corpus is never shuffled. Each task builds a word-level index over a few megabytes of whole
documents at a time and searches it for every benchmark window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, octet_length, pmod, xxhash64

from barsmith.llm import arrays
from barsmith.llm.fm_index import FMIndex
from barsmith.llm.frames import annotate
from barsmith.llm.spans import SPANS_TYPE, Spans
from barsmith.llm.words import NOT_ALPHANUMERIC, Words, split_words
from barsmith.session import materialize

BENCHMARK_BLOCK_BYTES = 8 * 2**20
BOUNDARY, FIRST_WORD = 1, 2

_HITS_SCHEMA = f"spans {SPANS_TYPE}, item_ids array<string>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, {_HITS_SCHEMA}, clean_text string"


@dataclass(frozen=True)
class _Windows:
    """Benchmark n-grams. Window i is ``word_ids[stops[i] - sizes[i]:stops[i]]`` in ``items[i]``."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    stops: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> "_Windows":
        words = split_words(benchmark["text"].combine_chunks(), NOT_ALPHANUMERIC)
        sizes = np.minimum(words.counts, window_words)
        window_counts = (words.counts - sizes + 1) * (sizes > 0)
        stops = arrays.concat_ranges(words.bounds[:-1] + sizes, window_counts)
        item_indices = arrays.offsets_to_row_indices(
            arrays.sizes_to_offsets(window_counts)
        )
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            words.ids,
            stops,
            sizes[item_indices],
            item_indices,
            item_ids,
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag and remove every word covered by a match with a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item (``item_id``, ``text``), or the entire
    item if shorter. Adds ``n_words``, ``n_hit``, the merged word ``spans``, the sorted ``item_ids``
    of matched items, and ``clean_text``, the text with those spans removed.

    The benchmark is sized and broadcast in blocks of about ``block_bytes``; each block requires one
    pass over the corpus. Texts are never truncated. Null and empty texts in either input have no
    words, and a null text stays null. Matches for an item with a null id are removed but not
    listed, and ``item_ids`` is deduplicated. Rows are processed independently of their ``doc_id``.
    """
    empty_hits = {
        "spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    scanned_df = docs.withColumns(empty_hits)
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            scanned_df = materialize(scanned_df.drop("clean_text"))
        windows = docs.sparkSession.sparkContext.broadcast(
            _Windows.of(block, window_words)
        )
        scanned_df = annotate(
            scanned_df, partial(_scan, windows), _RESULT_SCHEMA, list(empty_hits)
        )
    return scanned_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items, hash-partitioned into at least one block."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    for block_index in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).toArrow()


def _scan(
    block: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.ListArray,
    earlier_ids: pa.ListArray,
) -> Sequence:
    """Search a shard for one benchmark block and merge the hits with those from earlier blocks."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_rows = len(texts)
    hits, matches = _find_occurrences(words, block.value)
    spans = Spans(*map(np.append, hits, arrays.flatten_structs(earlier_spans))).merged()

    earlier = pa.table(
        [earlier_ids.value_parent_indices(), earlier_ids.flatten()], matches.schema
    )
    merged = _distinct(pa.concat_tables([matches, earlier]).drop_null())
    merged = merged.sort_by([("row", "ascending"), ("item_id", "ascending")])
    item_ids = arrays.list_array(
        merged["item_id"].combine_chunks(), merged["row"], n_rows
    )

    offsets = words.bounds[spans.rows]
    removal_spans = Spans(
        spans.rows,
        words.starts[offsets + spans.starts],
        words.stops[offsets + spans.stops - 1],
    )
    clean_texts = pc.if_else(texts.is_valid(), removal_spans.cut_from(texts), None)
    return [
        words.counts,
        spans.lengths(n_rows),
        spans.to_arrow(n_rows),
        item_ids,
        clean_texts,
    ]


def _find_occurrences(words: Words, windows: _Windows) -> tuple[Spans, pa.Table]:
    """Return the word spans that match a window and the ``item_id`` values matched per ``row``."""
    index = FMIndex(np.insert(words.ids + FIRST_WORD, words.bounds[:-1], BOUNDARY))
    vocab_indices = pc.index_in(words.vocabulary, windows.vocabulary)
    symbol_map = np.zeros(len(windows.vocabulary), np.int64)
    symbol_map[vocab_indices.drop_null()] = (
        np.flatnonzero(vocab_indices.is_valid()) + FIRST_WORD
    )
    first_rows, counts = index.search(
        symbol_map[windows.word_ids], windows.stops, windows.sizes
    )

    # Deduplicate phrases shared by multiple items so each is located only once.
    matched = np.flatnonzero(counts)
    phrase_keys = first_rows[matched] << 32 | windows.sizes[matched]
    _, unique_idx, window_to_phrase = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    phrases = matched[unique_idx]
    positions = index.locate(arrays.concat_ranges(first_rows[phrases], counts[phrases]))
    hit_to_phrase = arrays.offsets_to_row_indices(
        arrays.sizes_to_offsets(counts[phrases])
    )

    text_starts = words.bounds[:-1] + np.arange(1, len(words.bounds))
    rows = np.searchsorted(text_starts, positions, side="right") - 1
    starts = positions - text_starts[rows]
    item_ids = windows.item_ids.take(windows.items[matched])
    phrase_rows = _distinct(pa.table({"phrase": hit_to_phrase, "row": rows}))
    phrase_items = _distinct(
        pa.table({"phrase": window_to_phrase, "item_id": item_ids})
    )
    matches = phrase_rows.join(
        phrase_items, "phrase", join_type="inner", use_threads=False
    )
    hits = Spans(rows, starts, starts + windows.sizes[phrases][hit_to_phrase])
    return hits, matches.select(["row", "item_id"])


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
