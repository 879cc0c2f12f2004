"""Validation and parsing of landed bar CSV files.

Input can be in either format described in ``lines``. Each file has a ``file_id`` (higher means
later) and a ``path``. A valid line has five fields, each possibly empty: ticker, ISO timestamp,
open, close and volume. Any malformed line rejects the whole file, since no part of a truncated or
corrupt download can be trusted.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from barsmith.functions.parsing import (
    compatible_type_mask,
    narrowest_type,
    parse_decimal,
    parse_text,
    parse_timestamp,
)
from barsmith.operators.bars import has_key
from barsmith.operators.lines import data_lines, split_lines
from barsmith.schemas import BAR_COLUMNS

FILE_KEY = ("file_id", "path")

FIELD_PARSERS = {
    "ticker": parse_text,
    "timestamp": parse_timestamp,
    "open": parse_decimal,
    "close": parse_decimal,
    "volume": parse_decimal,
}


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into bar columns by position, flagging valid lines in ``is_good``."""
    fields = {name: get("fields", i) for i, name in enumerate(BAR_COLUMNS)}
    field_checks = [(field == "") | isnotnull(name) for name, field in fields.items()]
    is_valid = reduce(and_, field_checks, size("fields") == len(BAR_COLUMNS))
    return (
        data_lines(files, FILE_KEY)
        .withColumns(
            {name: FIELD_PARSERS[name](field) for name, field in fields.items()}
        )
        .select(*FILE_KEY, "line_no", *BAR_COLUMNS, is_valid.alias("is_good"))
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's line counts, first malformed line number and ``status``."""
    is_malformed = ~col("is_good")
    # Add a placeholder row (null line number) so files without data lines stay in the result.
    counts = (
        lines.unionByName(files.select(*FILE_KEY), allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            count("line_no").alias("data_lines"),
            count_if(is_malformed).alias("bad_lines"),
            F.min(when(is_malformed, col("line_no")))
            .cast("bigint")
            .alias("first_bad_line"),
            count_if(col("is_good") & ~has_key()).alias("null_key_lines"),
        )
    )
    status = (
        when(col("data_lines") == 0, "empty")
        .when(col("bad_lines") > 0, "refused")
        .otherwise("accepted")
    )
    return counts.withColumn("status", status)


def find_malformed_files(lines: DataFrame) -> DataFrame:
    """Return the files that contain malformed lines, with the rejection ``reason``."""
    reason = format_string(
        "%d bad line(s), the first is line %d", count("*"), F.min("line_no")
    )
    return lines.where(~col("is_good")).groupBy(*FILE_KEY).agg(reason.alias("reason"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column."""
    fields = split_lines(files, FILE_KEY).select(
        *FILE_KEY, "line_no", posexplode("fields").alias("i", "field")
    )
    field = col("field")
    is_header = col("line_no") == 1
    is_value = ~is_header & (field != "")
    # Aggregate headers and values separately first: with no strings in the aggregation buffer,
    # the bulk of the rows go through a hash aggregation instead of a sort.
    partial_aggs = fields.groupBy(
        *FILE_KEY, "i", when(is_header, field).alias("name")
    ).agg(
        count_if(is_value).alias("n_values"),
        bit_and(when(is_value, compatible_type_mask(field))).alias("types"),
    )
    return (
        partial_aggs.groupBy(*FILE_KEY, (col("i") + 1).alias("column_no"))
        .agg(
            F.max("name").alias("column_name"),
            F.sum("n_values").alias("n_values"),
            narrowest_type(bit_and("types")).alias("inferred_type"),
        )
        .where(isnotnull("column_name"))
    )


def find_schema_mismatches(files: DataFrame) -> DataFrame:
    """Return the files whose inferred schema does not match the bar table, with the ``reason``."""
    mismatch_message = format_string(
        "column %d is '%s' of type %s", "column_no", "column_name", "inferred_type"
    )
    schema_checks = (
        infer_column_types(files)
        .unionByName(files.select(*FILE_KEY), allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            count("column_no").alias("width"),
            F.min(when(~_matches_bar_schema(), mismatch_message)).alias("clash"),
        )
    )
    count_message = format_string(f"%d columns instead of {len(BAR_COLUMNS)}", "width")
    reason = when(col("width") != len(BAR_COLUMNS), count_message).otherwise(
        col("clash")
    )
    return schema_checks.select(*FILE_KEY, reason.alias("reason")).where(
        isnotnull("reason")
    )


def _matches_bar_schema() -> Column:
    """Return whether a column has the expected name for its position and a compatible type."""
    name = col("column_name")
    inferred_type = col("inferred_type")
    is_compatible = (
        when((name == "ticker") | (col("n_values") == 0), True)
        .when(name == "timestamp", inferred_type.isin("date", "timestamp"))
        .otherwise(inferred_type.isin("bigint", "double"))
    )
    return (
        name.eqNullSafe(try_element_at(lit(list(BAR_COLUMNS)), "column_no"))
        & is_compatible
    )
