"""Parse and validate analyst-uploaded bar data, whose headers may vary in case, padding and order.

The ``return`` and ``target`` columns are optional; each is derived only if the column is absent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)

from barsmith.functions.indicators import same_day_label
from barsmith.functions.parsing import parse_decimal, parse_text, parse_timestamp
from barsmith.operators.bars import has_key
from barsmith.operators.features import add_features
from barsmith.operators.lines import (
    count_data_lines,
    data_lines,
    header_line,
    split_lines,
)
from barsmith.operators.skew import lookup_join, materialize_if_needed
from barsmith.schemas import BAR_COLUMNS

FILE_KEY = ("upload_id",)
LINE_KEY = (*FILE_KEY, "line_no")
PADDING = " \t"

# The open price is not required when the return is supplied.
REQUIRED_WITH_RETURN = tuple(name for name in BAR_COLUMNS if name != "open")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names. Raise ``ValueError`` on missing or duplicate columns."""
    names = [name.strip(PADDING).lower() for name in df.columns]
    required = REQUIRED_WITH_RETURN if "return" in names else BAR_COLUMNS
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Columns named more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return each uploaded CSV file's normalized column names and whether its header is valid."""
    return _validate_headers(
        uploads if _is_archive(uploads) else split_lines(uploads, FILE_KEY)
    ).select(
        "upload_id",
        "path",
        array_join("names", ",").alias("column_names"),
        "has_return",
        "has_target",
        array_join("missing", ",").alias("missing_columns"),
        "accepted",
        "data_lines",
    )


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that fail header validation, with their actual and missing columns."""
    rejected = check_headers(uploads).where(~col("accepted"))
    return rejected.select("upload_id", "path", "column_names", "missing_columns")


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Parse accepted uploads, keeping rows with a ticker and timestamp. Invalid fields are null."""
    input_cols = ("ticker", "timestamp", "close", "volume", "return", "target")
    field_indexes = [
        (array_position("names", name) - 1).cast("int").alias(name)
        for name in input_cols
    ]
    header_cols = ["upload_id", "has_return", "has_target", *field_indexes]
    if _is_archive(uploads):
        lines = data_lines(
            _validate_headers(uploads)
            .where("accepted")
            .select(*header_cols, "content"),
            FILE_KEY,
        )
    else:
        lines = split_lines(uploads, FILE_KEY)
        accepted = _validate_headers(lines).where("accepted").select(header_cols)
        lines = lookup_join(
            lines.where(col("line_no") > 1), accepted, FILE_KEY, "inner"
        )

    def get_field(name: str) -> Column:
        return get("fields", col(name))

    parsed = lines.select(
        "upload_id",
        col("line_no").cast("int"),
        "has_return",
        "has_target",
        parse_text(get_field("ticker")).alias("ticker"),
        parse_timestamp(get_field("timestamp")).alias("timestamp"),
        parse_decimal(get_field("close")).alias("close"),
        parse_decimal(get_field("volume")).alias("volume"),
        parse_decimal(get_field("return")).alias("daily_return"),
        when(get_field("target") == "1", 1)
        .when(get_field("target") == "0", 0)
        .alias("target"),
    )
    return parsed.where(has_key())


def upload_features(uploads: DataFrame) -> DataFrame:
    """Return each valid row with its features and ``target``, computed per upload and ticker."""
    with_features = add_features(
        materialize_if_needed(upload_rows(uploads)),
        series=["upload_id", "ticker"],
        order=["timestamp", "line_no"],
        keep_return=col("has_return"),
    )
    target = when(col("has_target"), col("target")).otherwise(same_day_label())
    return with_features.withColumn("target", target)


def _is_archive(uploads: DataFrame) -> bool:
    return "content" in uploads.columns


def _validate_headers(source: DataFrame) -> DataFrame:
    """Validate the headers of an archive or a folder's split lines, returning one row per file."""
    if _is_archive(source):
        header = split(header_line(), ",")
        uploads = source.withColumns(
            {"header": header, "data_lines": count_data_lines()}
        )
    else:
        is_header = col("line_no") == 1
        header = coalesce(F.max(when(is_header, col("fields"))), lit([""]))
        uploads = source.groupBy("upload_id", "path").agg(
            header.alias("header"), count_if(~is_header).alias("data_lines")
        )
    names = transform("header", lambda name: lower(btrim(name, lit(PADDING))))
    has_return = array_contains("names", "return")
    bar_cols = lit(list(BAR_COLUMNS))
    cols_without_open = lit(list(REQUIRED_WITH_RETURN))
    required = when(has_return, cols_without_open).otherwise(bar_cols)
    missing = array_except(required, "names")
    return uploads.withColumn("names", names).withColumns(
        {
            "has_return": has_return,
            "has_target": array_contains("names", "target"),
            "missing": missing,
            "accepted": (size(missing) == 0)
            & (array_distinct("names") == col("names")),
        }
    )
