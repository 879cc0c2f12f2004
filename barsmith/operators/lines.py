"""Split text files into numbered lines.

Input comes in one of two formats. An archive has one row per file, with its full ``content``. A
directory is read in splits to support files of any size: it has one row per ``line``, in file
order, with the byte offset of its split in ``split_start``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from barsmith.functions.parsing import plain_fields
from barsmith.operators.series import running_total
from barsmith.operators.skew import lookup_join, task_count
from barsmith.session import materialize

LINE_END = r"\r?\n"
LINES_PER_BLOCK = 1024

# Parsing is far more expensive than reading, so limit the archive bytes handled by each task.
INPUT_BYTES_PER_TASK = 16 * 2**20


def header_line() -> Column:
    """Return the first line of ``content``."""
    header = substring_index("content", "\n", 1)
    return when(
        col("content").contains("\n"), _strip_carriage_return(header)
    ).otherwise(header)


def count_data_lines() -> Column:
    """Count the non-empty lines in ``content``, excluding the header."""
    n_non_empty = size(array_remove(split("content", LINE_END), ""))
    return (n_non_empty - (header_line() != "").cast("int")).cast("bigint")


def split_lines(
    files: DataFrame,
    key: Sequence[str],
    parse_fields: Callable[[Column], Column] = plain_fields,
) -> DataFrame:
    """Return one row per non-empty line, with its 1-based ``line_no`` and its ``fields``.

    The file's other columns are preserved.
    """
    is_archive = "content" in files.columns
    lines = (
        _split_contents(files, key) if is_archive else _assign_line_numbers(files, key)
    )
    line = col("line")
    return lines.where(line != "").withColumn("fields", parse_fields(line)).drop("line")


def data_lines(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the output of ``split_lines`` without the header."""
    return split_lines(files, key).where(col("line_no") > 1)


def _split_contents(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode ``content`` into lines, repartitioning by block to parse large files in parallel."""
    other_cols = [name for name in files.columns if name != "content"]
    block_starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))

    def build_block(start: Column) -> Column:
        lines = F.slice("lines", start, LINES_PER_BLOCK)
        return struct(start.alias("start"), lines.alias("block"))

    return (
        files.select(*other_cols, split("content", LINE_END).alias("lines"))
        .select(*other_cols, inline(transform(block_starts, build_block)))
        .repartition(task_count(files, INPUT_BYTES_PER_TASK), *key, "start")
        .select(*other_cols, "start", posexplode("block").alias("i", "line"))
        .select(*other_cols, (col("start") + col("i")).alias("line_no"), "line")
    )


def _assign_line_numbers(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number lines within each split, offset by the line count of the file's preceding splits."""
    split_key = [*key, "split_start"]
    indexed = materialize(lines.withColumn("_id", monotonically_increasing_id()))
    splits = indexed.groupBy(*split_key).agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_line_no = running_total(
        "size", Window.partitionBy(*key).orderBy("split_start")
    )
    offsets = splits.select(
        *split_key, (last_line_no - col("last_id")).alias("_offset")
    )
    return (
        lookup_join(indexed, offsets, split_key, "inner")
        .withColumns(
            {
                "line_no": expr("_id + _offset"),
                "line": _strip_carriage_return(col("line")),
            }
        )
        .drop("split_start", "_id", "_offset")
    )


def _strip_carriage_return(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")
