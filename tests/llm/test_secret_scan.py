"""Secret scanning tests. All credentials are fake and come from a seeded random generator."""

import string
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from barsmith.llm.secret_scan import (
    SecretForest,
    features,
    find_candidates,
    find_frequent_words,
)
from barsmith.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_document_rows,
    generate_text,
)

FILES_SCHEMA = "doc_id bigint, text string, source string"
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, label int"
)
DICTIONARY = "apple river stone cloud green table light horse".split()


def random_alphanumeric(seed: int, length: int = 32) -> str:
    return "".join(Random(seed).choices(string.ascii_letters + string.digits, k=length))


def make_labeled_files(spark, doc_ids: range):
    """Build files where every fourth holds a secret; the rest differ in value, context or path."""
    rows = []
    for i in doc_ids:
        phrase = "".join(Random(i).choices(DICTIONARY, k=6))
        line, path = [
            (f'token = "{random_alphanumeric(i)}"', "deploy/.env"),
            (f'token = "{phrase}"', "deploy/.env"),
            (f'commit = "{random_alphanumeric(i)}"', "deploy/.env"),
            (f'token = "{random_alphanumeric(i)}"', "tests/fixtures.py"),
        ][i % 4]
        rows.append((i, f"{generate_text(i, 20)} {line} {generate_text(-i, 20)}", path))
    return create_literal_df(spark, rows, FILES_SCHEMA)


@pytest.fixture(scope="module")
def forest(spark) -> SecretForest:
    findings = find_candidates(make_labeled_files(spark, range(400)))
    return SecretForest.fit(
        findings.withColumn("label", expr("int(doc_id % 4 = 0)")), DICTIONARY
    )


def test_forest_rejects_each_false_positive_type_in_unseen_files(spark, forest):
    predictions = collect_by_doc_id(
        forest.scan(make_labeled_files(spark, range(1000, 1200))), "is_secret"
    )
    assert predictions == {i: i % 4 == 0 for i in range(1000, 1200)}


def test_forest_save_load_round_trip(spark, work, forest):
    forest.save(spark, work.path("forest.json"))
    assert SecretForest.load(spark, work.path("forest.json")) == forest


def test_scan_plan_has_no_udfs(spark, forest):
    plan = (
        forest.scan(make_labeled_files(spark, range(4)))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        word in plan.toString() for word in ("Python", "Arrow", "Pandas", "UDF")
    )


def test_finds_candidates_at_correct_offsets_in_long_text(spark):
    values = [
        random_alphanumeric(1),
        random_alphanumeric(2, 9) + "!",
        random_alphanumeric(3, 42) + "==",
        random_alphanumeric(1),
        random_alphanumeric(4),
        random_alphanumeric(5),
    ]
    templates = [
        "{}",
        "é😀 password: '{}',",
        "A_VERY_LONG_SETTING_NAME={}",
        "({})",
        'f("{}")',
        "{}",
    ]
    filler = f"\n{generate_text('long', 20_000)} x = short\n"
    text = filler.join(
        template.format(value) for template, value in zip(templates, values)
    )
    files = create_literal_df(spark, [(1, text, "a")], FILES_SCHEMA)
    candidates = find_candidates(files).orderBy("start").collect()
    assert [row.candidate for row in candidates] == values
    for row in candidates:
        assert text.startswith(
            row.before + row.candidate + row.after, row.start - len(row.before)
        )


def test_extracts_expected_features_from_finding(spark):
    finding = create_literal_df(
        spark, [("greenAB12_", "api_key=", " dummy", "docs/a", 0)], FINDINGS_SCHEMA
    )
    feature_columns = features(DICTIONARY)
    assert finding.withColumns(feature_columns).select(
        *feature_columns
    ).first().asDict() == {
        "length": 10,
        "class_transitions": 0.3,
        "repeat_transitions": 0.1,
        "digit_share": 0.2,
        "punctuation_share": 0.1,
        "dictionary_coverage": 0.5,
        "settings_path": 0,
        "harmless_path": 1,
        "is_assigned": 1,
        "secret_cue": 1,
        "harmless_cue": 0,
        "example_cue": 1,
    }


def test_scan_handles_nulls_duplicates_column_name_collisions_and_empty_input(
    spark, forest
):
    secret_line = f'token = "{random_alphanumeric(7)}"'
    rows = [(i, text, "a") for i, text in make_document_rows(EDGE_CASE_TEXTS[:-2])] + [
        (None, secret_line, None)
    ] * 2
    colliding_columns = dict.fromkeys(
        ["candidate", "path", "start", "score", "found", "gaps"], lit(0)
    )
    files = create_literal_df(spark, rows, FILES_SCHEMA).withColumns(colliding_columns)
    findings = (
        forest.scan(files).select("doc_id", "path", "start", "candidate").collect()
    )
    assert findings == [(None, None, 9, random_alphanumeric(7))]
    assert forest.scan(files.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("labels", "confirms"), [([], True), ([None, 5], True), ([0, 0], False)]
)
def test_training_without_both_classes(spark, labels, confirms):
    rows = [
        (random_alphanumeric(i), None, None, None, label)
        for i, label in enumerate(labels)
    ]
    model = SecretForest.fit(create_literal_df(spark, rows, FINDINGS_SCHEMA))
    assert collect_by_doc_id(
        model.scan(make_labeled_files(spark, range(1))), "is_secret"
    ) == {0: confirms}


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, [(1, "pear fig pear of of of x1y x1y x1y"), (2, None), (3, "plum")]
    )
    assert find_frequent_words(docs, 2) == ["pear", "fig"]
