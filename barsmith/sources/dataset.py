"""Readers for a folder of input tables, each stored as a ``<name>.parquet`` file or folder."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from barsmith import schemas
from barsmith.operators.bars import clean_bars
from barsmith.session import create_literal_df
from barsmith.sources import files

TABLE_SCHEMAS = {
    "daily_bars": schemas.BARS,
    "staged_bars": schemas.STAGED_BARS,
    "provider_responses": schemas.PROVIDER_RESPONSES,
    "landed_files": schemas.LANDED_FILES,
    "bulk_files": schemas.BULK_FILES,
    "analyst_uploads": schemas.ANALYST_UPLOADS,
    "ingest_requests": schemas.INGEST_REQUESTS,
    "prediction_log": schemas.PREDICTION_LOG,
    "market_holidays": schemas.MARKET_HOLIDAYS,
}

# Streams process a backlog in micro-batches of this many bytes per core, committing after each.
BATCH_BYTES_PER_CORE = 2**30


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    if not files.is_folder(spark, files.require_exists(spark, path)):
        # The file source requires a directory or glob, so match a single file with a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return create_stream_reader(spark).schema(schema).parquet(path)


def with_empty_path(text_files: DataFrame) -> DataFrame:
    """Add an empty ``path`` column to files stored as table rows, whose IDs are already unique."""
    return text_files.withColumn("path", lit(""))


@dataclass(frozen=True)
class Dataset:
    """The input tables in one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table without applying any transformations."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._location(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        return stream_parquet(self.spark, self._location(name), TABLE_SCHEMAS[name])

    @property
    def bars(self) -> DataFrame:
        """The bar table, with NaN and infinity replaced by null."""
        return clean_bars(self.read("daily_bars"))

    @property
    def bars_if_any(self) -> DataFrame:
        """The bar table, or an empty DataFrame if it does not exist. Read errors still raise."""
        if files.exists(self.spark, self._location("daily_bars")):
            return self.bars
        return create_literal_df(self.spark, [], schemas.BARS)

    @property
    def staged(self) -> DataFrame:
        return self.read("staged_bars")

    @property
    def responses(self) -> DataFrame:
        return self.read("provider_responses")

    @property
    def landed(self) -> DataFrame:
        return with_empty_path(self.read("landed_files"))

    @property
    def uploads(self) -> DataFrame:
        return with_empty_path(self.read("analyst_uploads"))

    @property
    def requests(self) -> DataFrame:
        return self.read("ingest_requests")

    @property
    def log(self) -> DataFrame:
        return self.read("prediction_log")

    @property
    def holidays(self) -> DataFrame:
        return self.read("market_holidays")

    def _location(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")
