"""Corpus-wide line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barsmith.llm.frames import KEY, document_key, let, pack_rows, unpack_rows
from barsmith.operators.skew import materialize_join_side, lookup_join

FINGERPRINT = ["hash_a", "hash_b"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line in a window of consecutive lines that duplicates an earlier window.

    Lines are split on ``\\n`` and windows are matched exactly, using a 128-bit hash. Windows
    overlap and are computed on the original input. Occurrences are ordered by document id, then by
    line position. Adds ``n_lines``, the zero-based ``removed_lines`` and the remaining
    ``kept_text``.

    Texts shorter than one window and windows of only blank lines are skipped. A null text has no
    lines and stays null; texts are never truncated. Null ids sort last. Rows with the same id and
    text are treated as one document and all receive the same result.
    """
    lines = split("text", "\n").alias("lines")
    duplicate_windows = _find_duplicate_windows(
        docs.select(*document_key(), lines), window_lines
    )
    duplicate_indices = flatten(
        transform("starts", lambda start: sequence(start, start + window_lines - 1))
    )
    removals = (
        duplicate_windows.groupBy(*KEY)
        .agg(sort_array(collect_set("start")).alias("starts"))
        .select(*KEY, array_distinct(duplicate_indices).alias("removed"))
    )
    text = col("row.text")
    removed_indices = col("removed")
    deduplicated_text = let(
        split(text, "\n"),
        lambda doc_lines: _join_remaining_lines(doc_lines, removed_indices),
    )
    return unpack_rows(
        pack_rows(docs, *document_key()).join(
            materialize_join_side(removals).hinted, KEY, "left"
        ),
        n_lines=coalesce(array_size(split(text, "\n")), lit(0)).cast("long"),
        removed_lines=coalesce(removed_indices, array()),
        kept_text=when(removed_indices.isNull(), text).otherwise(deduplicated_text),
    )


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")


def _find_duplicate_windows(doc_lines: DataFrame, window_lines: int) -> DataFrame:
    """Return the document key and ``start`` line of each window, excluding first occurrences."""
    last_start = array_size("lines") - window_lines
    window_texts = transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda start: array_join(F.slice("lines", start + 1, window_lines), "\n"),
    )
    windows = (
        doc_lines.select(*KEY, posexplode(window_texts).alias("start", "window"))
        .where(col("window").rlike(r"\S"))
        .withColumns({name: xxhash64(lit(name), "window") for name in FINGERPRINT})
        .drop("window")
    )
    position_cols = [*KEY, "start"]
    first_occurrences = (
        windows.groupBy(*FINGERPRINT)
        .agg(
            F.min(struct(*position_cols)).alias("first"), count("*").alias("n_windows")
        )
        .where(col("n_windows") > 1)
        .select(
            *FINGERPRINT,
            *[col("first")[name].alias(f"first_{name}") for name in position_cols],
        )
    )
    first_position = struct(
        *[col(f"first_{name}").alias(name) for name in position_cols]
    )
    return lookup_join(windows, first_occurrences, FINGERPRINT, "inner").where(
        struct(*position_cols) > first_position
    )
