import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from barsmith.llm import queries
from barsmith.session import create_literal_df
from tests.llm.corpus import collect_by_doc_id, replace_random_words, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text("question", 60, 100)


def make_corpus_df(spark, rows):
    rows_with_metadata = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
    ]
    return create_literal_df(spark, rows_with_metadata, DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = create_literal_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean = generate_text(1, 120)
    one_line = generate_text(2, 200, 200)
    unique_suffix = generate_text(3, 60)
    clean_prefix = generate_text(4, 60)
    texts = [clean, one_line, "too short", None, clean, f"{clean}\n{unique_suffix}"]
    texts += [
        replace_random_words(one_line, 1, 2),
        f"{clean_prefix} {QUESTION}",
        QUESTION,
    ]
    make_corpus_df(spark, enumerate(texts)).write.parquet(f"{folder}/documents.parquet")
    encode = SentencePieceProcessor(model_file=queries.default_tokenizer()).encode
    expected_texts = {0: clean, 1: one_line, 5: unique_suffix, 7: f"{clean_prefix} "}
    assert collect_by_doc_id(
        corpus_pipeline.run(spark, folder), "text", "n_chars", "token_ids"
    ) == {
        doc_id: (text, len(text), encode(text))
        for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, folder, name, stage
):
    rows = [(1, generate_text(1, 60))] * 2 + [
        (None, generate_text(2, 60)),
        (3, generate_text(3, 30_000)),
    ]
    rows += [(4, None), (5, "")]
    colliding_columns = (
        "kept row kept_text clean_text n_words spans component_id doc".split()
    )
    docs = make_corpus_df(spark, rows).withColumns(
        dict.fromkeys(colliding_columns, lit(7))
    )
    result = stage(spark, docs, folder)
    added_columns = (
        ["token_ids", "n_tokens", "parity", "round_trip"]
        if name == "tokenization"
        else []
    )
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert result.columns == docs.columns + added_columns
    expected = docs.where("text > ''") if name == "quality_rules" else docs
    assert sorted(result.drop(*added_columns).collect(), key=str) == sorted(
        expected.collect(), key=str
    )
