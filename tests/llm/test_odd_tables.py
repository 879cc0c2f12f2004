"""Contract tests for all document operators: empty tables, null IDs and column name collisions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barsmith.llm import queries, tokenization
from barsmith.llm.decontamination import decontaminate
from barsmith.llm.line_dedup import remove_repeated_lines
from barsmith.llm.near_dedup import drop_near_duplicates
from barsmith.llm.quality_classifier import N_FEATURES, QualityModel
from barsmith.llm.quality_rules import apply_rules
from barsmith.llm.substring_dedup import remove_repeated_substrings
from barsmith.llm.toxicity import ToxicityModel
from tests.llm.corpus import documents, generate_text

RANDOM = np.random.default_rng(0)
INTERNAL_NAMES = "row doc variant offset lines removed spans _salt tile a.b".split()
OPERATORS = {
    "line dedup": remove_repeated_lines,
    "quality classifier": QualityModel.untrained(
        np.zeros((1, N_FEATURES)), RANDOM
    ).score,
    "quality rules": apply_rules,
    "toxicity": ToxicityModel.untrained(RANDOM).score,
    "decontamination": lambda df: decontaminate(
        df, df.select(col("doc_id").alias("item_id"), "text")
    ),
    "tokenization": lambda df: tokenization.encode(df, queries.default_tokenizer()),
    "substring dedup": remove_repeated_substrings,
    "near dedup": drop_near_duplicates,
}
parametrize_operators = pytest.mark.parametrize(
    "operator", OPERATORS.values(), ids=list(OPERATORS)
)


@parametrize_operators
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@parametrize_operators
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    spark, operator
):
    rows = [
        (1, generate_text("text", 60)),
        (1, generate_text("text", 60)),
        (2, None),
        (None, None),
        (None, "a"),
    ]
    baseline_df = operator(documents(spark, rows))
    extra_columns = sorted({*INTERNAL_NAMES, *baseline_df.columns} - {"doc_id", "text"})
    result_df = operator(
        documents(spark, rows).withColumns(dict.fromkeys(extra_columns, lit("extra")))
    )
    assert sorted(result_df.columns) == sorted(["doc_id", "text", *extra_columns])

    actual = [row.asDict(True) for row in result_df.collect()]
    expected = [
        dict.fromkeys(extra_columns, "extra") | row.asDict(True)
        for row in baseline_df.collect()
    ]
    assert len(actual) == len(rows)
    assert all(actual.count(row) == expected.count(row) for row in expected)
