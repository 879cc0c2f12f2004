from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from barsmith.llm import learning, queries
from barsmith.llm.learning import SampleLimits
from barsmith.llm.quality_classifier import QualityModel, extract_passage_features
from barsmith.llm.toxicity import (
    Sequences,
    ToxicityModel,
    flag_by_language,
    fit_language_thresholds,
)
from barsmith.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_document_rows,
    generate_text,
)

MODELS = (QualityModel, ToxicityModel)
# Synthetic placeholders for insults.
INSULTS = ("zzyzx", "qwopper", "blargh")
TEXTS = pa.array([generate_text(0, 200), "", generate_text(1, 30).upper(), "one"])
TARGETS = np.array([1, 0, 0, 1])


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def fit_model(spark, model_cls, make_text):
    rows = [(i, make_text(i, i % 4 == 0)) for i in range(300)]
    labels_df = make_labels_df(spark, [(i, int(i % 4 == 0)) for i, _ in rows])
    return model_cls.fit(documents(spark, rows), labels_df)


def randomize_weights(weights, rng):
    for name, value in weights.items():
        weights[name] = rng.normal(0, 0.3, value.shape) * (
            (value != 0) | (value.ndim == 1)
        )


def cross_entropy(model, inputs) -> float:
    scores = model.forward(inputs).scores
    return -np.log(np.where(TARGETS, scores, 1 - scores)).mean()


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = extract_passage_features(TEXTS)
    model = QualityModel.untrained(bags.features, rng)
    randomize_weights(model.weights, rng)
    for name, gradient in model.gradients(bags, TARGETS).items():
        max_index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        numerical_gradient = brute_force.numerical_derivative(
            lambda: cross_entropy(model, bags), model.weights[name], max_index
        )
        assert gradient[max_index] == pytest.approx(numerical_gradient, rel=1e-4), name


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = Sequences.of(TEXTS)
    untrained_model = ToxicityModel.untrained(rng)
    model = ToxicityModel(
        rng.normal(0, 0.1, untrained_model.table.shape), untrained_model.weights
    )
    randomize_weights(model.weights, rng)
    gradients, row_indices, row_gradients = model.gradients(sequences, TARGETS)
    np.add.at(
        gradients.setdefault("table", np.zeros_like(model.table)),
        row_indices,
        row_gradients,
    )
    for name, gradient in gradients.items():
        max_index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        values = model.weights.get(name, model.table)
        numerical_gradient = brute_force.numerical_derivative(
            lambda: cross_entropy(model, sequences), values, max_index
        )
        assert gradient[max_index] == pytest.approx(numerical_gradient, rel=1e-4), name


def test_attention_detects_marked_passage_at_end_of_long_text(spark):
    def make_text(seed, is_marked, n_before, n_after):
        passage = generate_text(-seed, 64, 64).replace(
            " ", "### " if is_marked else " "
        )
        return " ".join(
            [
                generate_text(seed, 64 * n_before),
                passage,
                generate_text(seed + 0.5, 64 * n_after),
            ]
        )

    model = fit_model(
        spark, QualityModel, lambda i, label: make_text(i, label, i % 23, i % 7)
    )
    rows = [(1, make_text(999, True, 60, 0)), (2, make_text(999, False, 60, 0))]
    result = collect_by_doc_id(
        model.score(documents(spark, rows)), "score", "n_passages", "key_passage"
    )
    assert result[1][0] > 0.8 and result[1][1:] == (61, 60)
    assert result[2][0] < 0.2


def test_max_pooling_detects_toxic_word_at_end_of_long_text(spark):
    def make_text(seed, is_toxic):
        return f"{generate_text(seed, 40)} {Random(seed).choice(INSULTS) * is_toxic} {generate_text(-seed, seed % 9)}"

    model = fit_model(spark, ToxicityModel, make_text)
    long_text = generate_text("long", 50_000)
    scores = collect_by_doc_id(
        model.score(documents(spark, [(1, f"{long_text} Zzyzx!"), (2, long_text)])),
        "score",
    )
    assert scores[1] > 0.9 and scores[2] < 0.1


@pytest.mark.parametrize("kind", MODELS)
def test_edge_case_scores_are_stable_across_repartitioning_and_save_load(
    spark, work, kind
):
    rows = make_document_rows([*EDGE_CASE_TEXTS, generate_text("text", 100)])
    edge_case_labels = [
        (None, 1),
        (rows[0][0], None),
        (rows[1][0], 7),
        (rows[2][0], 1),
        (12345, 1),
    ]
    labels_df = make_labels_df(spark, [(i, i % 2) for i, _ in rows] + edge_case_labels)
    docs_df = documents(spark, rows)
    baseline_scores = collect_by_doc_id(
        kind.fit(docs_df.coalesce(1), labels_df).score(docs_df.coalesce(1)), "score"
    )
    kind.fit(docs_df.union(docs_df), labels_df.repartition(3)).save(
        spark, work.path("model.npz")
    )
    reloaded_scores = collect_by_doc_id(
        kind.load(spark, work.path("model.npz")).score(docs_df), "score"
    )
    assert all(0 <= score <= 1 for score in baseline_scores.values())
    assert baseline_scores == pytest.approx(reloaded_scores, abs=1e-5)


@pytest.mark.parametrize("kind", MODELS)
def test_scores_default_to_one_half_without_labels(spark, kind):
    docs_df = documents(spark, make_document_rows(EDGE_CASE_TEXTS))
    model = kind.fit(docs_df, make_labels_df(spark, []))
    assert set(collect_by_doc_id(model.score(docs_df), "score").values()) == {0.5}


def test_training_sample_respects_row_and_size_limits(spark):
    docs_df = documents(spark, [(i, f"{i:010}") for i in range(100)])
    labels_df = make_labels_df(spark, [(i, 1) for i in range(100)])
    for limits, expected in [
        (SampleLimits(30, 10**6), 30),
        (SampleLimits(30, 125), 12),
    ]:
        assert (
            sum(map(len, learning.sample_training_chunks(docs_df, labels_df, limits)))
            == expected
        )


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"en": (0.1, 0.3), "fr": (0.8, 1.0), None: (0.1, 0.3)}
    cases = [
        (lang, scores[i % 2], i % 2)
        for lang, scores in scores_by_lang.items()
        for i in range(10)
    ]
    rows = [(i, *case) for i, case in enumerate([*cases, ("rare", 0.5, 1)])]
    scored_df = create_literal_df(
        spark, rows, "doc_id bigint, lang string, score double, label int"
    )
    result_rows = flag_by_language(
        scored_df, fit_language_thresholds(scored_df, scored_df)
    ).collect()
    thresholds = {row.lang: row.threshold for row in result_rows}
    assert thresholds == pytest.approx(
        {"en": 0.2, "fr": 0.9, None: 0.7, "rare": 0.7}, abs=0.002
    )
    assert all(
        row.flagged == (row.label and row.lang in ("en", "fr")) for row in result_rows
    )


@pytest.mark.parametrize(
    ("report", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_holdout_accuracy_meets_minimum_without_label_leakage(
    spark, medium_dir, tmp_path, report, label, least_accuracy
):
    scored_df = report(spark, medium_dir)
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labeled_df = scored_df.join(labels_df, "doc_id")
    accuracy = (
        labeled_df.where("held_out")
        .agg(avg(expr(f"int(predicted = {label})")))
        .first()[0]
    )
    assert accuracy >= least_accuracy

    flipped_labels_df = labeled_df.select(
        "doc_id", expr(f"if(held_out, 1 - {label}, {label}) AS {label}")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_by_doc_id(
        report(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(scored_df, "score")
