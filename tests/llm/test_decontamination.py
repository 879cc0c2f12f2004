from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barsmith.llm import queries
from barsmith.llm.decontamination import decontaminate
from barsmith.llm.fm_index import FMIndex
from barsmith.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)

COLUMNS = ("n_words", "n_hit", "spans", "item_ids")


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 9), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, int))
    size = np.array([len(phrase)])
    (first,), (count,) = index.search(np.array(phrase), size, size)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_edge_case_items_match_reference_across_block_sizes(spark, block_bytes):
    item_text = generate_text("item", 30, 50)
    other_text = generate_text("other", 10)
    items = [
        (2, item_text),
        (10, item_text),
        (10, other_text),
        (3, "TWO, three"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "or not"), (6, "😀")]
    first_nine_words = item_text.split(" ")[:9]
    next_nine_words = item_text.split(" ")[9:18]
    texts = [
        item_text,
        replace_random_words(item_text, 1, 1),
        " ".join(first_nine_words),
        " ".join(next_nine_words),
        f"{other_text}-{item_text}",
    ]
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *texts, f"{generate_text('long', 60_000)} {item_text}"]
    )
    result_df = decontaminate(
        documents(spark, rows), make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.contamination(
        rows, items
    )


def test_ngrams_do_not_span_documents_and_only_matched_words_are_removed(spark):
    rows = [(1, "red"), (2, "green"), (3, "Él: «a» RED,\ngreen! Fin"), (4, None)]
    result_df = decontaminate(
        documents(spark, rows).coalesce(1), make_benchmark_df(spark, [(1, "red green")])
    )
    assert collect_by_doc_id(result_df, "clean_text") == {
        1: "red",
        2: "green",
        3: "Él: «a» ! Fin",
        4: None,
    }


def test_empty_benchmark_leaves_text_unchanged(spark):
    result_df = decontaminate(
        documents(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result_df, *COLUMNS, "clean_text") == {
        1: (2, 0, [], [], "two words")
    }


def test_report_matches_reference_on_stored_documents(spark, medium_dir, stored_rows):
    items = (
        queries.read_table(spark, medium_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    hits = brute_force.contamination(stored_rows, items)
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, _, ids) in hits.items()
    }
    report_df = queries.contamination(spark, medium_dir)
    assert (
        collect_by_doc_id(
            report_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(contaminated for *_, contaminated in expected.values())
