"""Load DataFrames from a user-supplied table name or path.

A name with a slash or a file suffix is a path; anything else is a catalog table. A path is read as
Parquet unless it ends in ``.csv``, ``.json`` or ``.jsonl``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.sources import files, text_formats
from barsmith.sources.dataset import (
    with_empty_path,
    stream_parquet,
    create_stream_reader,
)
from barsmith.sources.tables import read_table

JSON_SUFFIXES = (".json", ".jsonl")
FILE_SUFFIXES = (".parquet", ".csv", *JSON_SUFFIXES)


def read_rows(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a table or files. If ``schema`` is omitted, it is inferred from the files."""
    if "/" not in location and not location.endswith(FILE_SUFFIXES):
        return read_table(spark, location)
    location = location.rstrip("/")
    if location.endswith(".csv"):
        return text_formats.read_csv(spark, location, schema)
    reader = spark.read.schema(schema) if schema else spark.read
    if location.endswith(JSON_SUFFIXES):
        return reader.options(**text_formats.JSON_OPTIONS).json(
            files.require_exists(spark, location)
        )
    return reader.parquet(files.require_exists(spark, location))


def responses(
    spark: SparkSession,
    location: str,
    bar_fields: Sequence[str] = schemas.PROVIDER_BAR_FIELDS,
) -> DataFrame:
    """Read provider responses. For JSON, ``bar_fields`` gives the source names of the four bar fields."""
    if location.rstrip("/").endswith(JSON_SUFFIXES):
        return text_formats.read_responses_json(spark, location, bar_fields)
    return read_rows(spark, location, schemas.PROVIDER_RESPONSES)


def stream_rows(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet or JSON files from a path."""
    if location.rstrip("/").endswith(JSON_SUFFIXES):
        reader = (
            create_stream_reader(spark)
            .schema(schema)
            .options(**text_formats.JSON_OPTIONS)
        )
        return reader.json(files.require_exists(spark, location))
    return stream_parquet(spark, location, schema)


def landed_files(
    spark: SparkSession, location: str, as_stream: bool = False
) -> DataFrame:
    """Read bar CSV files from a landing folder or a ``.parquet`` archive of such files."""
    if _is_archive(location):
        read_fn = stream_rows if as_stream else read_rows
        return with_empty_path(read_fn(spark, location, schemas.LANDED_FILES))
    reader = create_stream_reader(spark) if as_stream else spark.read
    return text_formats.read_landed_files(reader, files.require_exists(spark, location))


def uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read analyst CSV uploads from a folder or a ``.parquet`` archive of such files."""
    if _is_archive(location):
        return with_empty_path(read_rows(spark, location, schemas.ANALYST_UPLOADS))
    return text_formats.read_uploads(spark, location)


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
