"""Parsing, schema inference and validation for bulk CSV files.

Files may have quoted fields and arbitrary columns, and each one specifies its target table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    bit_and,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barsmith.functions import parsing
from barsmith.functions.parsing import TYPE_BITS
from barsmith.operators.lines import split_lines

ALL_TYPES_MASK = sum(TYPE_BITS.values())
# Minimum fraction of files that must agree for a new column to be inferred as numeric or temporal.
MIN_TYPE_AGREEMENT = 0.8

PARSERS = {
    "bigint": parsing.parse_integer,
    "double": parsing.parse_decimal,
    "date": parsing.parse_date,
    "timestamp": parsing.parse_timestamp,
    "string": lambda field: field,
}


def parse_records(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line with its unquoted ``fields`` (null if badly quoted)."""
    return split_lines(files, ["file_id"], parsing.quoted_fields)


def profile_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Profile each file: ``header``, ``n_rows``, compatible ``types`` and any error (``flaw``)."""
    is_header = col("line_no") == 1
    n_fields = array_size("fields")
    line_stats = records.groupBy("file_id").agg(
        count_if(~is_header).alias("n_rows"),
        F.min(when(isnull("fields"), col("line_no"))).alias("broken_line"),
        (F.min(n_fields) < F.max(n_fields)).alias("is_ragged"),
    )
    headers = records.where(is_header).select("file_id", col("fields").alias("header"))
    types = (
        records.where(~is_header)
        .select("file_id", posexplode("fields").alias("place", "field"))
        .groupBy("file_id", "place")
        .agg(bit_and(_field_type_mask(col("field"))).alias("bits"))
        .groupBy("file_id")
        .agg(sort_array(collect_list(struct("place", "bits")))["bits"].alias("types"))
    )
    names = array_distinct(
        F.filter(transform("header", lower), lambda name: name != "")
    )
    quote_error = format_string("broken quotes in line %d", "broken_line")
    error = (
        when(isnotnull("broken_line"), quote_error)
        .when(isnull("header"), "no header")
        .when(size(names) < size("header"), "empty or doubled column names")
        .when(col("is_ragged"), "lines of different widths")
    )
    profiles = files.select("file_id", "table_name")
    for metadata_df in (line_stats, headers, types):
        profiles = profiles.join(metadata_df, "file_id", "left")
    n_rows = coalesce("n_rows", lit(0)).alias("n_rows")
    return profiles.select(
        "file_id", "table_name", "header", n_rows, "types", error.alias("flaw")
    )


def infer_columns(profiles: DataFrame) -> dict[str, str]:
    """Infer a schema from the valid files' most common header and the types its files agree on."""
    valid_df = profiles.where(isnull("flaw"))
    most_common = (
        valid_df.groupBy("header").count().orderBy(desc("count"), "header").first()
    )
    if not most_common:
        return {}

    def infer_type(mask: Column) -> Column:
        candidates = []
        for widest in ("double", "timestamp"):
            is_compatible = when(
                mask != ALL_TYPES_MASK, mask.bitwiseAND(TYPE_BITS[widest]) != 0
            )
            meets_threshold = avg(is_compatible.cast("int")) >= MIN_TYPE_AGREEMENT
            candidates.append(when(meets_threshold, bit_and(when(is_compatible, mask))))
        return parsing.narrowest_type(coalesce(*candidates))

    type_exprs = [infer_type(get("types", i)) for i in range(len(most_common.header))]
    types = (
        valid_df.where(col("header") == lit(most_common.header))
        .agg(*type_exprs)
        .first()
    )
    return dict(zip(most_common.header, types, strict=True))


def refusal(schema: Mapping[str, str]) -> Column:
    """Return a profiled file's rejection reason for the target schema, or null if it is valid."""
    expected_header = lit(list(schema)).cast("array<string>")
    type_errors = [
        when(
            get("types", i).bitwiseAND(TYPE_BITS[dtype]) == 0, f"{name} is not {dtype}"
        )
        for i, (name, dtype) in enumerate(schema.items())
        if dtype != "string"
    ]
    return coalesce(
        "flaw", when(col("header") != expected_header, "other columns"), *type_errors
    )


def cast_records(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast the data lines of validated files to the given schema."""
    return records.where(col("line_no") > 1).select(
        *[
            PARSERS[dtype](get("fields", i)).alias(name)
            for i, (name, dtype) in enumerate(schema.items())
        ]
    )


def _field_type_mask(field: Column) -> Column:
    """Return the bit mask of types compatible with a field.

    An empty field matches any type. Integers beyond 64 bits stay strings to preserve precision.
    """
    is_overflow = (
        field.rlike(parsing.INTEGER_PATTERN) & parsing.parse_integer(field).isNull()
    )
    return (
        when(coalesce(field, lit("")) == "", ALL_TYPES_MASK)
        .when(is_overflow, 0)
        .otherwise(parsing.compatible_type_mask(field))
    )
