from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm import arrays, queries, substring_dedup
from barsmith.llm.lyndon_sort import suffix_arrays
from barsmith.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)

COLUMNS = ("n_bytes", "n_removed", "spans", "kept_bytes")


def assert_matches_brute_force(spark, texts, length=100):
    rows = make_document_rows(texts)
    result = remove_repeated_substrings(documents(spark, rows), length)
    assert collect_by_doc_id(result, *COLUMNS) == brute_force.repeated_substrings(
        rows, length
    )


@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes), min_size=1
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize("excerpt_bytes", [substring_dedup.EXCERPT_BYTES, 777])
def test_matches_brute_force_on_duplicates_edits_overlaps_and_edge_cases(
    spark, monkeypatch, excerpt_bytes
):
    monkeypatch.setattr(substring_dedup, "EXCERPT_BYTES", excerpt_bytes)
    text = generate_text("text", 300)
    long_text = generate_text("long", 30_000)
    fragments = [text[:60], text[60:120]]
    copies = [
        text,
        text,
        replace_random_words(text, 1, 9),
        text[:99],
        text[:100],
        text[40:141],
    ]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_TEXTS, *fragments, *copies, long_text + text + long_text[:5000]],
    )


@pytest.mark.parametrize("length", [8, 33])
def test_custom_min_length_on_nearly_periodic_text(spark, length):
    rng = np.random.default_rng(length)
    texts = ["".join(rng.choice(["ab", "aab"], 150, p=[0.9, 0.1])) for _ in range(12)]
    assert_matches_brute_force(spark, texts, length)


def test_frequent_passage_is_deduplicated_in_multiple_passes(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "PLAY_OFF_LANE_PIECES", 3)
    passage = generate_text("passage", 40)
    texts = [
        generate_text(i, 20) + passage + generate_text(i % 90, 9) for i in range(200)
    ]
    assert_matches_brute_force(spark, texts)


def test_identical_segments_are_sorted_once(monkeypatch):
    text = generate_text("stretch", 80).encode()
    sort_input_sizes = []

    def suffix_arrays_spy(data, offsets):
        sort_input_sizes.append(len(data))
        return suffix_arrays(data, offsets)

    monkeypatch.setattr(substring_dedup, "suffix_arrays", suffix_arrays_spy)
    segment = {"variant": 0, "offset": 0, "lane": 7, "split": False, "text": text}
    shard = pa.Table.from_pylist(
        [{"doc": doc} | segment for doc in reversed(range(30))]
    )
    duplicates = substring_dedup._find_shard_duplicates(shard, 100).to_pylist()
    removed_spans = sorted(
        (row["doc"], row["offset"], row["stop"]) for row in duplicates
    )
    assert removed_spans == [(doc, 0, len(text)) for doc in range(1, 30)]
    assert sort_input_sizes == [len(text)]


def test_passage_skewed_in_one_batch_is_deduplicated_across_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LANE_PIECES", 3)
    monkeypatch.setattr(substring_dedup, "BATCH_PIECES", 200)
    passage = generate_text("passage", 60)
    rows = make_document_rows(
        [generate_text(i, 20) + passage + generate_text(i % 7, 30) for i in range(40)]
    )
    skewed_rows = rows[1:-1]
    sparse_rows = [rows[0], rows[3], rows[-1]]
    docs = (
        documents(spark, skewed_rows)
        .coalesce(1)
        .union(documents(spark, sparse_rows).repartition(2))
    )
    result = remove_repeated_substrings(docs).select("doc_id", *COLUMNS).distinct()
    assert result.count() == len(rows)
    assert collect_by_doc_id(result, *COLUMNS) == brute_force.repeated_substrings(
        rows, 100
    )


def test_partial_utf8_character_is_dropped_from_text(spark):
    shared_prefix = generate_text("shared", 40)
    result = remove_repeated_substrings(
        documents(spark, [(1, shared_prefix + "é"), (2, shared_prefix + "è!")])
    )
    assert collect_by_doc_id(result, "kept_bytes", "kept_text")[2] == (b"\xa8!", "!")


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text("text", 50)
    rows = [(None, text), (5, text), (5, text), (5, "another text")]
    result = remove_repeated_substrings(documents(spark, rows)).select(
        "doc_id", "kept_text"
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        [(None, ""), *rows[1:]], key=str
    )


def test_report_matches_brute_force(spark, medium_dir, stored_rows):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (
            n_bytes,
            n_removed,
            spans,
            kept_bytes,
        ) in brute_force.repeated_substrings(stored_rows).items()
    }
    report = queries.repeated_substrings(spark, medium_dir)
    assert (
        collect_by_doc_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
