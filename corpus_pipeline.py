"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
updating ``n_chars`` when the text changes. Every stage processes text of any length without
truncation, passes through extra columns regardless of name, and returns an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from barsmith.llm import cli, tokenization
from barsmith.llm.decontamination import decontaminate
from barsmith.llm.frames import pack_rows, unpack_rows
from barsmith.llm.line_dedup import remove_repeated_lines
from barsmith.llm.near_dedup import drop_near_duplicates
from barsmith.llm.quality_rules import apply_rules
from barsmith.llm.queries import default_tokenizer, read_table
from barsmith.session import new_scratch_path
from barsmith.sources.files import WorkingCopy


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text.

    Rows are evaluated independently, regardless of id. Values exactly at a threshold pass.
    """
    return unpack_rows(apply_rules(pack_rows(docs, "text")).where("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents left blank.

    Null and empty texts pass through unchanged. Documents are ordered by ascending id, nulls last.
    Rows with the same id and text count as one document and get the same result.
    """
    deduplicated_df = remove_repeated_lines(_pack_metadata(docs))
    became_blank = (size("removed_lines") > 0) & ~col("kept_text").rlike(r"\S")
    return _unpack_metadata(deduplicated_df.where(~became_blank), "kept_text")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with null or empty text or a null id are always kept. Rows that share an id are kept or
    dropped together.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop fully contaminated documents.

    Null and empty texts pass through unchanged. Rows are evaluated independently, regardless of id.
    """
    decontaminated_df = decontaminate(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    is_fully_contaminated = (col("n_hit") > 0) & (col("n_hit") == col("n_words"))
    return _unpack_metadata(
        decontaminated_df.where(~is_fully_contaminated), "clean_text"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip`` columns.

    Columns with these names are overwritten. Null and empty texts yield no tokens; no row is dropped.
    """
    return tokenization.encode(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_by_rules),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", cut_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared scratch storage.

    Losing an executor then recomputes only part of one stage. Each checkpoint is deleted once the
    next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        checkpoint = WorkingCopy(result_df, new_scratch_path(spark, name))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = spark.read.schema(result_df.schema).parquet(checkpoint.folder)
        previous_checkpoint = checkpoint
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns out of an operator's reach in ``row``."""
    row_without_text = col("row").withField("text", lit(None).cast("string"))
    return pack_rows(docs, "doc_id", "text").withColumn("row", row_without_text)


def _unpack_metadata(packed_df: DataFrame, text_column: str) -> DataFrame:
    """Reverse ``_pack_metadata``, using ``text_column`` as the new text."""
    row = col("row").withField("text", col(text_column))
    for field in packed_df.schema["row"].dataType:
        if field.name == "n_chars":
            is_unchanged = col(text_column).eqNullSafe(col("text"))
            n_chars = when(is_unchanged, col("row.n_chars")).otherwise(
                length(text_column)
            )
            row = row.withField("n_chars", n_chars.cast(field.dataType))
    return unpack_rows(packed_df.select(row.alias("row")))


if __name__ == "__main__":
    cli.main([run])
