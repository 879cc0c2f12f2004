import pytest
from pyspark.sql.functions import avg, expr

from barsmith.llm import quality_rules, queries
from barsmith.llm.quality_rules import Rule, apply_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_document_rows,
    generate_text,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    long_text = generate_text("long", 100_000)
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            "a a a",
            "a a a a",
            "a b c x a b c",
            "#<>|",
            long_text + long_text[:900],
        ]
    )
    expected = {doc_id: brute_force.rule_counts(text) for doc_id, text in rows}
    assert (
        collect_by_doc_id(apply_rules(documents(spark, rows)), *COUNT_COLUMNS)
        == expected
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "START_BITS", 61)
    text = generate_text("collisions", 400)
    rows = make_document_rows(
        [text, f"{text} {text[:300]}", "a b c d", "ab c d a bc d", "a b c a b c"]
    )
    expected = {doc_id: brute_force.rule_counts(text) for doc_id, text in rows}
    assert (
        collect_by_doc_id(apply_rules(documents(spark, rows)), *COUNT_COLUMNS)
        == expected
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean = generate_text("clean", 120)
    failing_text_by_rule = {
        "n_words": generate_text("clean", 49),
        "mean_word_length": f"{clean} {'x' * 1000}",
        "symbol_ratio": clean.replace("a ", "a### "),
        "stop_word_ratio": " ".join(word + "x" for word in words("clean", 120)),
        "repeat_word_ratio": clean + " spam" * 121,
        "dup_line_ratio": clean.replace("\n", "\nmenu\nmenu\n"),
        "bullet_line_ratio": "- " + clean.replace("\n", "\n • "),
        "ellipsis_line_ratio": clean.replace("\n", "... \r\n"),
    }
    rows = list(
        enumerate(
            [
                clean,
                generate_text("clean", 50),
                clean + " spam" * 120,
                *failing_text_by_rule.values(),
            ]
        )
    )
    actual = collect_by_doc_id(
        apply_rules(documents(spark, rows)), "failed_rules", "kept"
    )
    assert actual == dict(
        enumerate([([], True)] * 3 + [([name], False) for name in failing_text_by_rule])
    )


def test_rules_and_stop_words_are_configurable(spark):
    docs = documents(spark, [(1, "Ja ja nee"), (2, "the end")])
    result = apply_rules(
        docs, [Rule("stop_word_ratio", minimum=0.5)], stop_words=["ja"]
    )
    assert collect_by_doc_id(result, "kept") == {1: True, 2: False}
    assert collect_by_doc_id(apply_rules(docs, []), "kept") == {1: True, 2: True}
    with pytest.raises(ValueError, match="Unknown measure"):
        apply_rules(docs, [Rule("length", 1)])


def test_filter_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, small_dir
):
    filtered_docs = apply_rules(
        queries.read_table(spark, small_dir, "documents")
    ).where("kept")
    plan = filtered_docs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("split(") == plan.count("xxhash64(") == 1
    # One sort for all n-gram hashes, and one for the n-grams that share a hash.
    assert plan.count("sort_array(") == 2


def test_report_matches_brute_force_and_quality_labels(spark, medium_dir, stored_rows):
    report = queries.rule_verdicts(spark, medium_dir)
    counts = {doc_id: brute_force.rule_counts(text) for doc_id, text in stored_rows}
    expected = {i: (*c, c[0] < 50 or 2 * c[-1] > c[0]) for i, c in counts.items()}
    assert collect_by_doc_id(report, *COUNT_COLUMNS, "base_failed") == expected
    assert report.where("base_failed AND kept").isEmpty()
    labels = queries.read_table(spark, medium_dir, "labels")
    labeled_docs = report.where("NOT base_failed").join(labels, "doc_id")
    assert labeled_docs.agg(avg(expr("int(kept = (quality = 1))"))).first()[0] > 0.98
