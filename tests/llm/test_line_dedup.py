from random import Random

from barsmith.llm import queries
from barsmith.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_document_rows,
    generate_text,
)

COLUMNS = ("n_lines", "removed_lines", "kept_text")


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [(2, "x\na\nb\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd")]
    result = collect_by_doc_id(remove_repeated_lines(documents(spark, rows)), *COLUMNS)
    assert result == {1: (4, [], "a\nb\nc\nd"), 2: (8, [1, 2, 3, 4], "x\ny\na\nb")}


def test_skewed_windows_and_edge_case_texts_match_reference(spark, large_plans):
    rng = Random(1)
    long_text = generate_text("long", 40_000, 2)
    texts = ["\n".join(rng.choices(["a", "a", "b", "", " "], k=12)) for _ in range(150)]
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, f"{long_text}\n{long_text}"]
    )
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.repeated_lines(rows)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc"), (5, "a\nb\nc"), (5, "a\nb\nc"), (5, "d\ne\nf")]
    result_df = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "kept_text"
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [*rows[1:], (None, "")]


def test_downstream_filter_does_not_recompute_split_per_line(spark, small_dir):
    result_df = remove_repeated_lines(queries.read_table(spark, small_dir, "documents"))
    plan = (
        result_df.where("kept_text > ''")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "lambdafunction(split(" not in plan


def test_report_matches_reference_on_stored_documents(spark, medium_dir, stored_rows):
    report_df = queries.repeated_lines(spark, medium_dir)
    assert collect_by_doc_id(report_df, *COLUMNS) == brute_force.repeated_lines(
        stored_rows
    )
