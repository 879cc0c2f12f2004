"""CSV and JSON file I/O."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barsmith import schemas
from barsmith.functions.dates import iso_text
from barsmith.session import observe_metrics
from barsmith.sources import files

# Use RFC 4180 quoting, preserve whitespace, and parse timestamps without a time zone as UTC.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

JSON_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

# Unquoted empty fields are null regardless of this marker. With Spark's default, "" would be too.
UNUSED_NULL_MARKER = uuid.uuid4().hex

# Matches the output of a completed or interrupted ``write_csv``.
CSV_OUTPUT_GLOB = "{part-*.csv,_SUCCESS,_temporary,.*.crc}"


def write_csv(df: DataFrame, folder: str) -> int:
    """Write CSV with a header and ISO timestamps, overwriting previous output; return the row count.

    Each partition becomes one file, so file name order preserves the order of sorted input. A folder
    containing anything but previous CSV output is rejected, so a mistyped path cannot destroy data.
    """
    if not files.contains_only_matching(df.sparkSession, folder, CSV_OUTPUT_GLOB):
        raise FileExistsError(f"{folder} holds other files than earlier CSV output")
    iso_columns = {
        name: iso_text(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    output_df, observation = observe_metrics(
        df.withColumns(iso_columns), n_rows=count("*")
    )
    output_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return observation.get["n_rows"]


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    quoted_newlines: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on a missing location or a malformed record.

    Columns are matched to ``schema`` by position; if it is omitted, the schema is inferred.
    ``quoted_newlines`` allows multiline fields, but each file is then read by a single task.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        mode="FAILFAST",
        multiLine=quoted_newlines,
        nullValue=UNUSED_NULL_MARKER,
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(files.require_exists(spark, location))


def write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV and read it back with the same schema.

    The files are read in splits unless a string value contains a line break.
    """
    concatenated_strings = concat_ws(
        "", *[name for name, dtype in df.dtypes if dtype == "string"]
    )
    df, observation = observe_metrics(
        df, n_broken=count_if(concatenated_strings.rlike(r"[\r\n]"))
    )
    write_csv(df, folder)
    return read_csv(
        df.sparkSession, folder, df.schema, bool(observation.get["n_broken"])
    )


def read_responses_json(
    spark: SparkSession,
    location: str,
    bar_fields: Sequence[str] = schemas.PROVIDER_BAR_FIELDS,
) -> DataFrame:
    """Read provider responses from JSON Lines files, one response per line.

    ``bar_fields`` are the provider's names for a bar's epoch milliseconds, open, close and volume.
    """
    source_schema = f"{schemas.RESPONSE_HEADER}, results {schemas.PROVIDER_RESULTS.format(*bar_fields)}"
    reader = spark.read.schema(source_schema).options(**JSON_OPTIONS)
    results = col("results").cast(
        schemas.PROVIDER_RESULTS.format(*schemas.PROVIDER_BAR_FIELDS)
    )
    return reader.json(files.require_exists(spark, location)).withColumn(
        "results", results
    )


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read raw CSV lines from a landing folder, using each file's modification time as its id."""
    arrival_micros = unix_micros("_metadata.file_modification_time")
    return _read_lines(reader, location, arrival_micros.alias("file_id"))


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read raw CSV lines from an upload folder, using a hash of each file's path as its id."""
    upload_id = xxhash64("_metadata.file_path").alias("upload_id")
    return _read_lines(spark.read, files.require_exists(spark, location), upload_id)


def _read_lines(
    reader: DataFrameReader | DataStreamReader, location: str, file_id: Column
) -> DataFrame:
    return reader.text(location, lineSep="\n").select(
        file_id,
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
