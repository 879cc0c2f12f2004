"""Exact substring deduplication with suffix arrays.

A *window* is a string of ``length`` bytes. Equal windows must meet in one suffix array, wherever
in the corpus they lie, so windows are routed by their content:

1. A window's *anchor* is the least hash among its substrings of ``ANCHOR_BYTES``. Equal windows
   have equal anchors, and so do most neighbours: a *piece* is a run of windows with one anchor.
2. An anchor that occurs once rules out a repeat. The pieces of any other anchor go to a *lane*
   named after one place where it occurs, so copies of a passage travel in long stretches.
3. Each lane gets a suffix array, in which equal windows are neighbours. All but the earliest go.
   Only stretches of windows whose hash recurs enter the array, and equal stretches enter once.
4. An anchor with too many pieces is dealt over several lanes. The windows that come first in such
   a lane play off in another pass, each as its own anchor, until no anchor is split any more.

Hashes only choose the lane. Every removal rests on a comparison of the bytes themselves.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from barsmith.llm import arrays
from barsmith.llm.frames import (
    KEY,
    annotate_packed,
    iter_chunks,
    document_key,
    slice_by_size,
    map_chunks,
    pack_rows,
    prepare_workers,
)
from barsmith.llm.lyndon_sort import suffix_arrays
from barsmith.llm.spans import SPANS_TYPE, Spans
from barsmith.operators.skew import reduce_output_partitions
from barsmith.session import materialize_with_metrics, shuffles_released

ANCHOR_BYTES = 32
SEGMENT_BYTES = 1024
EXCERPT_BYTES = 2**20
# Target pieces per anchor per partition. Later passes compare equal windows, which sort quickly.
LANE_PIECES = 32
PLAY_OFF_LANE_PIECES = 1024
# Pieces are shuffled in blocks. Approximate number per packed batch and per anchor bucket.
BATCH_PIECES = 2**18
# An anchor that exceeds this many partitions within one batch is salted before the shuffle.
HOT_ANCHOR_PARTITIONS = 4
SHARD_BYTES = 2**22
# Bytes of partition data per sort call. Sorting uses about 80 bytes of memory per input byte.
SORTING_BYTES = 2**20
HASHING_BYTES = 2**16
WINDOWS_PER_STEP = 2**13
WORD_BYTES = 8

EXCERPT_KEY = [*KEY, "offset"]
_EXCERPT_KEY_SCHEMA = "doc bigint, variant bigint, offset bigint"
_PIECE_DTYPE = np.dtype(
    [(name, "<i8") for name in [*EXCERPT_KEY, "anchor"]]
    + [("start", "<i4"), ("n_windows", "<i4"), ("recurs", "?"), ("split", "?")]
)
_ROUTES_SCHEMA = (
    f"{_EXCERPT_KEY_SCHEMA}, start int, n_windows int, lane bigint, split boolean"
)
_SEGMENTS_SCHEMA = f"{_EXCERPT_KEY_SCHEMA}, lane bigint, split boolean, text binary"
_MATCH_RESULTS_SCHEMA = f"{_EXCERPT_KEY_SCHEMA}, stop bigint, text binary"
_RESULT_SCHEMA = f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary, kept_text string"


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Adds ``n_bytes``, ``n_removed``, the
    merged ``spans`` of removed bytes, the remaining ``kept_bytes``, and ``kept_text``, which drops
    any partial UTF-8 characters left by the removal.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the
    same id and text are treated as one document and all receive the same result.
    """
    if length < WORD_BYTES:
        raise ValueError(f"length must be at least {WORD_BYTES}")
    excerpts = _split_into_excerpts(docs, length)
    spans = collect_list(struct(col("offset").alias("start"), "stop")).alias("spans")
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    with shuffles_released(docs.sparkSession):
        repeats = (
            _find_duplicate_ranges(excerpts, n_bytes, length).groupBy(*KEY).agg(spans)
        )
    joined = pack_rows(docs, *document_key()).join(repeats.hint("merge"), KEY, "left")
    return annotate_packed(
        joined.select("row", "spans"), _remove_duplicate_spans, _RESULT_SCHEMA
    )


def _split_into_excerpts(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded excerpts that overlap so each window lies in exactly one."""
    last_start = F.length("text").cast("long") - length
    offsets = when(last_start >= 0, sequence(lit(0), last_start, lit(EXCERPT_BYTES)))
    excerpt_text = substring("text", col("offset") + 1, EXCERPT_BYTES + length - 1)
    return (
        docs.select(*document_key(), col("text").cast("binary").alias("text"))
        .withColumn("offset", explode(offsets))
        .select(*EXCERPT_KEY, excerpt_text.alias("text"))
    )


def _find_duplicate_ranges(excerpts: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Return byte ranges ``offset:stop`` that together cover the excerpts' duplicate windows."""
    duplicate_ranges = []
    width = min(ANCHOR_BYTES, length)
    pieces_per_partition = LANE_PIECES
    for seed in count():
        cut = partial(_split_by_anchor, length=length, width=width, seed=seed)
        # The sliding minimum of n hashes changes about every (n + 1) / 2 positions.
        n_pieces = 2 * n_bytes // (length - width + 2)
        routes = _route_pieces(
            excerpts, cut, n_pieces // BATCH_PIECES + 1, pieces_per_partition
        )
        matches = reduce_output_partitions(
            _match_routed_segments(excerpts, routes, length)
        )
        match_results, metrics = materialize_with_metrics(
            matches, undecided=F.sum(F.length("text"))
        )
        duplicate_ranges.append(match_results.where(col("text").isNull()).drop("text"))
        if not metrics["undecided"]:
            return reduce(DataFrame.unionByName, duplicate_ranges)
        excerpts = match_results.where(col("text").isNotNull()).drop("stop")
        n_bytes = metrics["undecided"]
        width = length
        pieces_per_partition = PLAY_OFF_LANE_PIECES


def _route_pieces(
    excerpts: DataFrame, cut: Callable, n_buckets: int, pieces_per_partition: int
) -> DataFrame:
    """Assign a partition to each piece with a repeated anchor and group the pieces by excerpt."""
    batch_size = BATCH_PIECES

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, HASHING_BYTES)
        ):
            buffer.append(cut(chunk))
            n_buffered += len(buffer[-1])
            if n_buffered >= batch_size:
                yield _pack_anchor_buckets(
                    np.concatenate(buffer), n_buckets, pieces_per_partition
                )
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_anchor_buckets(
                np.concatenate(buffer), n_buckets, pieces_per_partition
            )

    prepare_workers(excerpts.sparkSession)
    return (
        excerpts.mapInArrow(pack_batches, "bucket int, pieces binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _assign_partitions(blocks, pieces_per_partition),
            _ROUTES_SCHEMA,
        )
        .groupBy(*EXCERPT_KEY)
        .agg(collect_set(struct("start", "n_windows", "lane", "split")).alias("pieces"))
    )


def _match_routed_segments(
    excerpts: DataFrame, routes: DataFrame, length: int
) -> DataFrame:
    """Shuffle routed segments into shards of whole partitions and find each shard's duplicates."""
    n_windows = aggregate("pieces.n_windows", lit(0), lambda acc, x: acc + x)
    n_bytes = n_windows + size(array_distinct("pieces.lane")) * (length - 1)
    routes, metrics = materialize_with_metrics(
        reduce_output_partitions(routes), size=F.sum(n_bytes)
    )
    routed = excerpts.join(routes.hint("merge"), EXCERPT_KEY)
    n_shards = (metrics["size"] or 0) // SHARD_BYTES + 1
    return (
        map_chunks(
            routed,
            partial(_extract_segments, length=length),
            _SEGMENTS_SCHEMA,
            SORTING_BYTES,
        )
        .withColumn("shard", pmod(xxhash64("lane"), lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_duplicates(shard, length), _MATCH_RESULTS_SCHEMA
        )
    )


def _split_by_anchor(
    excerpts: pa.RecordBatch, length: int, width: int, seed: int
) -> np.ndarray:
    """Split the windows of each excerpt into runs that share an anchor of ``width`` bytes."""
    data, bounds = arrays.flatten_bytes(excerpts["text"])
    hashes = _rolling_hashes(np.pad(data, (0, length)), width, seed)
    # Pack the position into the low 32 bits so the minimum also gives the anchor's position.
    packed_keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_positions = _sliding_reduce(
        packed_keys, 1, length - width + 1, np.minimum
    ).astype(np.uint32)

    is_run_start = arrays.change_mask(anchor_positions)
    is_run_start[bounds] = True
    run_starts, run_lengths = arrays.find_runs(is_run_start[: len(data)])
    rows = np.searchsorted(bounds, run_starts, side="right") - 1
    run_lengths = np.minimum(run_lengths, bounds[rows + 1] - length + 1 - run_starts)
    rows = rows[run_lengths > 0]
    run_starts = run_starts[run_lengths > 0]
    run_lengths = run_lengths[run_lengths > 0]
    anchors = hashes[anchor_positions[run_starts]].view(np.int64)
    starts = run_starts - bounds[rows]

    # Periodic text repeats the same anchor, so merge those runs into one piece per SEGMENT_BYTES.
    first_runs, n_anchors = arrays.find_runs(
        arrays.change_mask(rows, anchors, starts // SEGMENT_BYTES)
    )
    pieces = np.zeros(len(first_runs), _PIECE_DTYPE)
    for name in EXCERPT_KEY:
        pieces[name] = excerpts[name].to_numpy()[rows[first_runs]]
    pieces["anchor"], pieces["recurs"] = anchors[first_runs], n_anchors > 1
    pieces["start"], pieces["n_windows"] = starts[first_runs], np.add.reduceat(
        run_lengths, first_runs
    )
    return pieces


def _pack_anchor_buckets(
    pieces: np.ndarray, n_buckets: int, pieces_per_partition: int
) -> pa.RecordBatch:
    """Pack a batch of pieces into one block per anchor bucket.

    Hot anchors are salted per batch to avoid bucket skew. The first piece keeps the original
    anchor so that the ``split`` flag propagates to pieces from other batches.
    """
    _, first_indices, anchor_indices, anchor_counts = np.unique_all(pieces["anchor"])
    pieces["split"] = (anchor_counts > HOT_ANCHOR_PARTITIONS * pieces_per_partition)[
        anchor_indices
    ]
    salted_indices = np.flatnonzero(
        pieces["split"] & (first_indices[anchor_indices] != np.arange(len(pieces)))
    )
    first_pieces = pieces[first_indices[anchor_indices[salted_indices]]]
    pieces["anchor"][salted_indices] = _hash_rows(
        *[first_pieces[name] for name in [*EXCERPT_KEY, "anchor"]]
    )

    buckets = (pieces["anchor"] % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = buckets.argsort(kind="stable")
    first_indices, anchor_counts = arrays.find_runs(arrays.change_mask(buckets[order]))
    bounds = arrays.sizes_to_offsets(anchor_counts * _PIECE_DTYPE.itemsize)
    blocks = arrays.binary_array(pieces.take(order).view(np.uint8), bounds).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"bucket": buckets[order[first_indices]].astype(np.int32), "pieces": blocks}
    )


def _assign_partitions(blocks: pa.Table, pieces_per_partition: int) -> pa.Table:
    """Filter a bucket to pieces with a repeated anchor and assign each a partition key."""
    pieces = arrays.flatten_bytes(blocks["pieces"].combine_chunks())[0].view(
        _PIECE_DTYPE
    )
    order = pieces["anchor"].argsort()
    _, run_lengths = arrays.find_runs(arrays.change_mask(pieces["anchor"][order]))
    is_repeated = (run_lengths > 1).repeat(run_lengths) | (
        pieces["recurs"] | pieces["split"]
    )[order]
    pieces = pieces.take(order[is_repeated])

    run_starts, run_lengths = arrays.find_runs(arrays.change_mask(pieces["anchor"]))
    segment_indices = (pieces["offset"] + pieces["start"]) // SEGMENT_BYTES
    base_keys = np.minimum.reduceat(
        pieces["variant"] ^ segment_indices, run_starts
    ).repeat(run_lengths)
    # Round up to a power of two so the anchors of one passage tend to get the same partition count.
    n_partitions = 2 ** np.ceil(
        np.log2(np.ceil(run_lengths / pieces_per_partition))
    ).astype(np.int64).repeat(run_lengths)
    is_split = (n_partitions > 1) | np.logical_or.reduceat(
        pieces["split"], run_starts
    ).repeat(run_lengths)
    salt = _hash_rows(pieces["doc"], pieces["variant"], segment_indices) % n_partitions
    partition_keys = np.where(
        is_split, _hash_rows(base_keys, n_partitions, salt), base_keys
    )
    columns = {
        name: pieces[name].copy() for name in [*EXCERPT_KEY, "start", "n_windows"]
    }
    return pa.table(columns | {"lane": partition_keys, "split": is_split})


def _extract_segments(excerpts: pa.RecordBatch, length: int) -> Sequence:
    """Extract the bytes of the routed pieces, merging adjacent pieces in the same partition."""
    pieces = arrays.flatten_structs(excerpts["pieces"])
    order = np.lexsort((pieces[3], pieces[1], pieces[0]))
    # Duplicate input rows may route a hot anchor's piece to several partitions. Keep only one.
    order = order[arrays.change_mask(pieces[0][order], pieces[1][order])]
    rows, starts, n_windows, partition_keys, is_split = (
        column[order] for column in pieces
    )
    cumulative_gaps = starts - arrays.sizes_to_offsets(n_windows)[:-1]
    run_starts, _ = arrays.find_runs(
        arrays.change_mask(rows, partition_keys, is_split, cumulative_gaps)
    )
    rows = rows[run_starts]
    starts = starts[run_starts]
    data, bounds = arrays.flatten_bytes(excerpts["text"])
    texts = _gather_byte_slices(
        data, bounds[rows] + starts, np.add.reduceat(n_windows, run_starts) + length - 1
    )
    offsets = excerpts["offset"].to_numpy()[rows] + starts
    return [
        *excerpts.select(KEY).take(rows).columns,
        offsets,
        partition_keys[run_starts],
        is_split[run_starts],
        texts,
    ]


def _find_shard_duplicates(shard: pa.Table, length: int) -> pa.Table:
    """Return duplicate ranges with null text, and ranges that need another pass with their text."""
    key_columns = ["lane", *EXCERPT_KEY]
    shard = shard.sort_by([(name, "ascending") for name in key_columns])
    # Deduplicate segments from duplicate input rows so that a document does not match itself.
    shard = shard.filter(
        arrays.change_mask(*[shard[name].to_numpy() for name in key_columns])
    )
    partition_indices, partition_sizes = _partition_indices_and_sizes(shard)
    match_results, candidates = [], []
    for batch_slice in slice_by_size(partition_sizes, HASHING_BYTES):
        segments = shard[
            partition_indices.searchsorted(
                batch_slice.start
            ) : partition_indices.searchsorted(batch_slice.stop)
        ]
        unique_segments, candidate_segments = _split_by_hash_uniqueness(
            segments, length
        )
        match_results.append(_select_cross_partition_candidates(unique_segments))
        candidates.append(candidate_segments)
    shard = pa.concat_tables(candidates).combine_chunks()

    text_ids = shard["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(shard), bool)
    is_first[
        np.unique(
            _partition_indices_and_sizes(shard)[0] << 32 | text_ids, return_index=True
        )[1]
    ] = True
    match_results.append(_mark_duplicates(shard.filter(~is_first)))
    shard = shard.filter(is_first)

    # The largest partition determines the number of sort steps, so batch partitions of similar size.
    partition_indices, partition_sizes = _partition_indices_and_sizes(shard)
    size_order = partition_sizes.argsort()
    for batch_slice in slice_by_size(partition_sizes[size_order], SORTING_BYTES):
        first_occurrences, duplicates = _split_first_and_duplicate_windows(
            shard.filter(np.isin(partition_indices, size_order[batch_slice])), length
        )
        match_results += [
            _select_cross_partition_candidates(first_occurrences),
            _mark_duplicates(duplicates),
        ]
    return pa.concat_tables(match_results).combine_chunks()


def _partition_indices_and_sizes(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based partition indices and bytes per partition for segments sorted by ``lane``."""
    partition_indices = arrays.change_mask(segments["lane"].to_numpy()).cumsum() - 1
    sizes = pc.binary_length(segments["text"]).to_numpy()
    return partition_indices, np.bincount(partition_indices, sizes).astype(np.int64)


def _split_by_hash_uniqueness(
    segments: pa.Table, length: int
) -> tuple[pa.Table, pa.Table]:
    """Split segments into runs of windows with unique hashes and runs with duplicate hashes."""
    data, bounds = arrays.flatten_bytes(segments["text"].combine_chunks())
    is_window_start = _window_start_mask(bounds, length)
    # Pack the position into the low 32 bits so sorting the hashes also sorts the windows.
    packed_keys = _rolling_hashes(data, length, 0) >> np.uint64(32) << np.uint64(32)
    packed_keys = np.sort(
        (packed_keys | np.arange(len(packed_keys), dtype=np.uint64))[
            is_window_start[: len(packed_keys)]
        ]
    )
    is_new_hash = np.append(arrays.change_mask(packed_keys >> np.uint64(32)), True)
    is_unique = np.zeros(len(data), bool)
    is_unique[packed_keys.astype(np.uint32)] = is_new_hash[:-1] & is_new_hash[1:]
    return _select_window_runs(segments, is_unique, length), _select_window_runs(
        segments, is_window_start & ~is_unique, length
    )


def _split_first_and_duplicate_windows(
    segments: pa.Table, length: int
) -> tuple[pa.Table, pa.Table]:
    """Split each partition's windows into runs of first occurrences and runs of duplicates."""
    data, bounds = arrays.flatten_bytes(segments["text"].combine_chunks())
    partition_keys = segments["lane"].to_numpy()
    is_window_start = _window_start_mask(bounds, length)
    suffixes = suffix_arrays(
        data, bounds[np.append(arrays.change_mask(partition_keys), True)]
    )
    window_starts = suffixes[is_window_start[suffixes]]
    is_new_partition = arrays.change_mask(
        partition_keys.repeat(np.diff(bounds) - length + 1)
    )
    run_starts, _ = arrays.find_runs(
        is_new_partition | _differs_from_previous(data, window_starts, length)
    )
    # A partition's segments are in corpus order, so the minimum position is the first occurrence.
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(window_starts, run_starts)] = True
    return _select_window_runs(segments, is_first, length), _select_window_runs(
        segments, is_window_start & ~is_first, length
    )


def _window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within its segment."""
    return np.arange(bounds[-1]) <= (bounds[1:] - length).repeat(np.diff(bounds))


def _select_window_runs(segments: pa.Table, mask: np.ndarray, length: int) -> pa.Table:
    """Return one segment for each run of windows selected by ``mask``."""
    data, bounds = arrays.flatten_bytes(segments["text"].combine_chunks())
    starts, sizes = arrays.find_runs(arrays.change_mask(mask))
    starts, sizes = starts[mask[starts]], sizes[mask[starts]] + length - 1
    rows = bounds.searchsorted(starts, side="right") - 1
    columns = {
        name: segments[name].to_numpy()[rows]
        for name in [*EXCERPT_KEY, "lane", "split"]
    }
    columns["offset"] += starts - bounds[rows]
    return pa.table(
        columns | {"text": _gather_byte_slices(data, starts, sizes).cast(pa.binary())}
    )


def _mark_duplicates(segments: pa.Table) -> pa.Table:
    return _build_match_results(segments, pa.nulls(len(segments), pa.binary()))


def _select_cross_partition_candidates(segments: pa.Table) -> pa.Table:
    """Select first occurrences that need another pass because their anchor spans partitions."""
    unresolved = segments.filter(segments["split"])
    return _build_match_results(unresolved, unresolved["text"])


def _build_match_results(
    segments: pa.Table, texts: pa.Array | pa.ChunkedArray
) -> pa.Table:
    stops = pc.add(segments["offset"], pc.binary_length(segments["text"]))
    return (
        segments.select(EXCERPT_KEY)
        .append_column("stop", stops)
        .append_column("text", texts)
    )


def _differs_from_previous(
    data: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    differs = np.ones(len(window_starts), bool)
    for offset in range(0, len(window_starts), WINDOWS_PER_STEP):
        batch = window_starts[offset : offset + WINDOWS_PER_STEP + 1]
        window_bytes = pa.py_buffer(sliding_window_view(data, length)[batch])
        windows = pa.Array.from_buffers(
            pa.binary(length), len(batch), [None, window_bytes]
        )
        differs[offset + 1 : offset + len(batch)] = pc.not_equal(
            windows[1:], windows[:-1]
        )
    return differs


def _remove_duplicate_spans(texts: pa.Array, repeats: pa.ListArray) -> Sequence:
    spans = Spans(*arrays.flatten_structs(repeats)).merged()
    kept_bytes = spans.cut_from(texts)
    kept_texts = [value.decode(errors="ignore") for value in kept_bytes.to_pylist()]
    n_bytes = np.diff(arrays.flatten_bytes(texts)[1])
    return [
        n_bytes,
        spans.lengths(len(texts)),
        spans.to_arrow(len(texts)),
        kept_bytes,
        kept_texts,
    ]


def _hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute one hash per row from the given 64-bit columns."""
    words = (column.astype(np.uint64) for column in columns)
    return reduce(lambda acc, word: arrays.mix64(acc + word), words, 0).view(np.int64)


def _rolling_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position."""
    words = arrays.sliding_uint64_view(data) + np.uint64(seed)
    return arrays.mix64(
        _sliding_reduce(words, WORD_BYTES, width, lambda a, b: arrays.mix64(a) + b)
    )


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` positions by doubling."""
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )
