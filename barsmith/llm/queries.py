"""Predefined reports, each applying one operator to the full tables in a data directory."""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from barsmith.llm import tokenization, toxicity
from barsmith.llm.decontamination import decontaminate
from barsmith.llm.line_dedup import remove_repeated_lines
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.quality_classifier import QualityModel
from barsmith.llm.quality_rules import apply_rules
from barsmith.llm.substring_dedup import remove_repeated_substrings
from barsmith.session import materialize

TOKENIZER_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def default_tokenizer() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and report the remaining text and removed lines."""
    deduplicated = remove_repeated_lines(_read_texts(spark, sf_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_lines", n_removed, "removed_lines", "kept_text"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = _read_texts(spark, sf_dir)
    is_held_out = _assign_fold(5) == 0
    model = QualityModel.fit(
        docs, _read_labels(spark, sf_dir, "quality").where(~is_held_out)
    )
    columns = _prediction_columns(is_held_out, QUALITY_THRESHOLD)
    return model.score(docs).select(*columns, "n_passages", "key_passage")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's counts, rule results, and whether it is too short or repetitive."""
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_rules(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both fixed and per-language thresholds.

    One third of the labels is held out when fitting the model and the thresholds.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = _assign_fold(3) == 1
    labels = _read_labels(spark, sf_dir, "toxic").where(~is_held_out)
    scored = materialize(
        toxicity.ToxicityModel.fit(docs, labels).score(docs).drop("text")
    )
    flagged = toxicity.flag_by_language(
        scored, toxicity.fit_language_thresholds(scored, labels)
    )
    columns = _prediction_columns(is_held_out, toxicity.DEFAULT_THRESHOLD)
    return flagged.select(*columns, "threshold", "flagged")


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark n-gram overlap: word counts, spans and matched items."""
    result = decontaminate(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def tokenized_documents(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    encoded = tokenization.encode(
        _read_texts(spark, sf_dir), model_path or default_tokenizer()
    )
    return encoded.drop("text")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and output hash."""
    return remove_repeated_substrings(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicates(_read_texts(spark, sf_dir))


REPORTS = (
    repeated_lines,
    quality_scores,
    rule_verdicts,
    toxicity_scores,
    contamination,
    tokenized_documents,
    repeated_substrings,
    near_duplicate_classes,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out.alias("held_out"), "score", predicted]
