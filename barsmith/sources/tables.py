"""Catalog tables maintained by jobs, stored as plain Parquet and partitioned by period.

Parquet tables have no ``MERGE``. An upsert appends to insert-only partitions and overwrites only
those with updates or deletes. Spark swaps partitions one at a time, so an interruption could lose
one. The replacement rows are therefore staged first, and the next job to open the table completes
an interrupted swap. A table supports one writer at a time; any Spark session can read it by
name.
"""

import re
import secrets
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    collect_set,
    conv,
    getbit,
    lit,
    shiftright,
    substr,
    substring_index,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from barsmith.functions.dates import utc_date
from barsmith.functions.numbers import as_column
from barsmith.operators.skew import (
    JoinSide,
    fits_broadcast,
    estimate_input_bytes,
    is_small_input,
    size_in_bytes,
)
from barsmith.session import (
    create_literal_df,
    materialize_with_count,
    materialize_with_metrics,
    observe_metrics,
)
from barsmith.sources import files

PARTITION_COLUMN = "period"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel period assigned to every row of an unpartitioned table.
UNPARTITIONED_PERIOD = date(1970, 1, 1)

# Rows dated outside this range go to the first or last partition.
FIRST_DAY = date(1600, 1, 1)
LAST_DAY = date(9999, 12, 31)

NAME_PATTERN = re.compile(r"(?:(\w+)\.)?(\w+)", re.ASCII)

# Maximum table size per partition granularity, keeping partitions large but cheap to rewrite.
MAX_TABLE_BYTES_BY_PERIOD = {"year": 4 * 2**30, "month": 256 * 2**30}
PERIODS = (*MAX_TABLE_BYTES_BY_PERIOD, "day")

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
FEW_PERIODS = 12

# Size of each bitmap produced by ``bitmap_construct_agg``.
BITMAP_BYTES = 4096


def choose_partition_period(table_bytes: int) -> str:
    """Choose the partition granularity for a table of the given size."""
    return next(
        (
            period
            for period, limit in MAX_TABLE_BYTES_BY_PERIOD.items()
            if table_bytes <= limit
        ),
        "day",
    )


class Batch(NamedTuple):
    """Materialized rows, with their ``n_rows``, ``size`` and ``periods`` metrics in ``figures``."""

    rows: DataFrame
    figures: dict[str, Any]


class Table:
    """A table opened for writing. The table and its namespace are created if needed.

    With a ``time_column``, rows are partitioned by its UTC year, month or day. An existing table
    keeps the ``period`` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        time_column: str | None = None,
        period: str = "month",
    ):
        if period not in PERIODS:
            raise ValueError(f"The period must be one of {PERIODS}, not {period!r}")
        self.spark = spark
        self.name = name
        self.schema = schema
        self.time_column = time_column
        self._fields = StructType.fromDDL(schema)
        self._folder = resolve_table_folder(spark, name)
        self._data = f"{self._folder}/data"
        self.period = self._register(period)
        self._finish_pending_swap()

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> "Table | None":
        """Open a table with its stored layout, or return None if it does not exist."""
        layout = files.read_json(
            spark, f"{resolve_table_folder(spark, name)}/layout.json"
        )
        return cls(spark, name, **layout) if layout else None

    @property
    def columns(self) -> list[str]:
        return self._fields.names

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A later write makes the result stale."""
        self._finish_pending_swap()
        return self._scan(periods).select(self.columns)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions that contain the given UTC dates."""
        start_fields = {"year": {"month": 1, "day": 1}, "month": {"day": 1}, "day": {}}[
            self.period
        ]
        return self.read(
            {min(max(day, FIRST_DAY), LAST_DAY).replace(**start_fields) for day in days}
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to."""
        if self.is_new or not self.time_column:
            return self.read()
        return self.read(rows.agg(self._periods()).first()[0])

    def count(self) -> int:
        """Return the row count, scanning only the partitions written since the last count."""
        if not self.time_column:
            return self.read().count()
        self._finish_pending_swap()
        row_counts = self._note("sizes") or {}
        if uncounted_periods := [
            period for period in self._stored_periods() if period not in row_counts
        ]:
            counts_df = (
                self._scan(uncounted_periods)
                .groupBy(_partition_folder_name(col(PARTITION_COLUMN)))
                .count()
            )
            row_counts |= dict.fromkeys(uncounted_periods, 0) | dict(
                counts_df.collect()
            )
            self._set_note("sizes", row_counts)
        return sum(row_counts.values())

    @property
    def is_new(self) -> bool:
        """True until the first write to the table completes."""
        return not self._note("written")

    def seed(self, rows: DataFrame) -> None:
        """Load initial data into a new table. Do nothing if it has already been written to."""
        if self.is_new:
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, keeping the old data until the new data is staged."""
        self._finish_pending_swap()
        if self.is_new:
            self._write(rows, "overwrite")
        else:
            self._swap(self._conform(rows), "static")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without deduplicating."""
        self._finish_pending_swap()
        self._write(rows, "append")

    def append_unseen(self, rows: DataFrame) -> int:
        """Append distinct rows not already stored (null-safe comparison) and return their count."""
        new_df, metrics = self.stage(rows.select(self.columns).distinct())
        n_new = metrics["n_rows"]
        if self._folders(metrics["periods"]):
            existing_df = self.read(metrics["periods"])
            join_condition = [
                new_df[name].eqNullSafe(existing_df[name]) for name in self.columns
            ]
            new_df, n_new = materialize_with_count(
                new_df.join(existing_df, join_condition, "left_anti")
            )
        if n_new:
            self.append(new_df)
        else:
            # A previous attempt may have written its files but failed before updating the catalog.
            self._update_catalog(metrics["periods"])
        return n_new

    def upsert(
        self,
        rows: DataFrame | Batch,
        key_columns: Sequence[Column | str],
        deleted: Column | None = None,
    ) -> int:
        """Upsert ``rows``, replacing stored rows that match on ``key_columns`` and inserting the rest.

        Rows with the same key must belong to the same partition. Rows matching ``deleted`` are
        tombstones that only delete. Returns the input row count; an empty batch writes nothing.
        """
        changes_df, metrics = rows if isinstance(rows, Batch) else self.stage(rows)
        keys_df = changes_df.select(
            [as_column(key).alias(f"_key{i}") for i, key in enumerate(key_columns)]
        )
        can_broadcast = fits_broadcast(self.spark, metrics["size"])
        keys_df = JoinSide(keys_df, metrics["n_rows"], can_broadcast).hinted
        join_condition = [
            as_column(key) == col(name)
            for key, name in zip(key_columns, keys_df.columns)
        ]
        upserts_df = self._conform(
            changes_df if deleted is None else changes_df.where(~deleted)
        )

        periods_to_rewrite = [
            period for period in metrics["periods"] if self._folders([period])
        ]
        existing_df = self.read(periods_to_rewrite)
        bitmaps_df = None
        if periods_to_rewrite and not can_broadcast:
            bitmaps_df, periods_to_rewrite = self._mark(
                _with_row_positions(existing_df).join(
                    keys_df, join_condition, "left_semi"
                )
            )
        elif metrics["size"] < estimate_input_bytes(existing_df):
            # Pruning insert-only partitions is worthwhile only if the batch is smaller than the stored data.
            periods_to_rewrite = (
                existing_df.join(keys_df, join_condition, "left_semi")
                .agg(self._periods())
                .first()[0]
            )
        if periods_to_rewrite:
            existing_df = self.read(periods_to_rewrite)
            if bitmaps_df is None:
                unchanged_df = existing_df.join(keys_df, join_condition, "left_anti")
            else:
                unchanged_df = _drop_marked_rows(existing_df, bitmaps_df)
            merged_df = unchanged_df.unionByName(
                upserts_df.where(self._period().isin(periods_to_rewrite))
            )
            self._swap(merged_df, "dynamic", periods_to_rewrite)
        if len(periods_to_rewrite) < len(metrics["periods"]):
            self.append(upserts_df.where(~self._period().isin(periods_to_rewrite)))
        return metrics["n_rows"]

    def stage(self, rows: DataFrame) -> Batch:
        """Materialize incoming rows before the table changes, and return them with their metrics."""
        self._finish_pending_swap()
        n_rows = F.count("*")
        n_dated = F.count(self._period())
        rows, metrics = materialize_with_metrics(
            rows,
            n_rows=n_rows,
            n_dated=n_dated,
            periods=self._periods(),
            size=size_in_bytes(rows),
        )
        if metrics["n_dated"] < metrics["n_rows"]:
            raise ValueError(
                f"Rows without a {self.time_column} cannot be merged into {self.name}"
            )
        return Batch(rows, metrics)

    @property
    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, {PARTITION_COLUMN} date"
            if self.time_column
            else self.schema
        )

    def _register(self, period: str) -> str:
        """Register the table in the catalog and return its partition granularity."""
        expected_layout = {"schema": self.schema, "time_column": self.time_column}
        layout = self._note("layout")
        is_registered = self.spark.catalog.tableExists(self.name)
        if layout is None:
            if is_registered:
                raise ValueError(
                    f"{self.name} was created elsewhere; seed a new table from it"
                )
            layout = expected_layout | {"period": period}
            self._set_note("layout", layout)
        elif any(layout[key] != value for key, value in expected_layout.items()):
            raise ValueError(
                f"{self.name} has the layout {layout}, but this job needs {expected_layout}"
            )
        if not is_registered:
            files.make_folder(self.spark, self._data)
            partition_clause = (
                f"PARTITIONED BY ({PARTITION_COLUMN})" if self.time_column else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self._stored_schema}) USING parquet {partition_clause} "
                "LOCATION {data}",
                data=self._data,
            )
            if not self.is_new:
                self._update_catalog(self._stored_periods())
        return layout["period"]

    def _day(self) -> Column:
        is_date = self._fields[self.time_column].dataType.typeName() == "date"
        return col(self.time_column) if is_date else utc_date(self.time_column)

    def _period(self) -> Column:
        if not self.time_column:
            return lit(UNPARTITIONED_PERIOD)
        day = self._day()
        day = (
            when(day < FIRST_DAY, FIRST_DAY)
            .when(day > LAST_DAY, LAST_DAY)
            .otherwise(day)
        )
        return day if self.period == "day" else trunc(day, self.period)

    def _periods(self) -> Column:
        """Build an aggregate of the distinct partition values. The date range bounds its size."""
        return collect_set(self._period())

    def _mark(self, positions_df: DataFrame) -> tuple[DataFrame | None, list[date]]:
        """Return row-position bitmaps (None if too large to broadcast) and the affected partitions.

        The bitmaps act as deletion vectors, using one bit per row to filter data without shuffling it.
        """
        bitmaps_df = positions_df.groupBy(
            "_file", "_stretch", self._period().alias("_period")
        ).agg(bitmap_construct_agg("_bit").alias("_marks"))
        bitmaps_df, metrics = materialize_with_metrics(
            bitmaps_df,
            periods=collect_set("_period"),
            size=size_in_bytes(bitmaps_df) + F.count("*") * BITMAP_BYTES,
        )
        return (
            bitmaps_df if fits_broadcast(self.spark, metrics["size"]) else None
        ), metrics["periods"]

    def _scan(self, periods: Collection[date | str] | None) -> DataFrame:
        folders = self._folders(periods)
        if not folders:
            return create_literal_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self._data
        )
        return reader.parquet(*folders)

    def _stored_periods(self) -> list[str]:
        name_parts = (
            name.partition("=") for name in files.list_entries(self.spark, self._data)
        )
        return [
            period for column, _, period in name_parts if column == PARTITION_COLUMN
        ]

    def _folders(self, periods: Collection[date | str] | None) -> list[str]:
        """Return the non-empty folders for ``periods``, to avoid listing files in other partitions."""
        candidates = (
            [self._data] if periods is None else map(self._period_folder, periods)
        )
        return [
            folder for folder in candidates if files.has_contents(self.spark, folder)
        ]

    def _period_folder(self, period: date | str) -> str:
        return (
            f"{self._data}/{PARTITION_COLUMN}={period}"
            if self.time_column
            else self._data
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [col(field.name).cast(field.dataType) for field in self._fields]
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        n_periods: int | None = None,
    ) -> None:
        rows = self._conform(rows)
        row_counts = self._note("sizes")
        is_full_overwrite = (mode, overwrite_mode) == ("overwrite", "static")
        replaced_periods = self._stored_periods() if is_full_overwrite else []
        if self.time_column:
            has_few_periods = (
                self.period == "year" if n_periods is None else n_periods <= FEW_PERIODS
            )
            # Rebalancing splits skewed days across tasks and coalesces small days into shared files.
            if mode == "append" or not has_few_periods or is_small_input(rows):
                rows = (
                    rows.withColumn("_day", self._day())
                    .hint("rebalance", "_day")
                    .drop("_day")
                )
            rows = rows.withColumn(PARTITION_COLUMN, self._period())
        rows, observation = observe_metrics(
            rows, periods=collect_set(_partition_folder_name(self._period()))
        )
        writer = (
            rows.write.partitionBy(PARTITION_COLUMN) if self.time_column else rows.write
        )
        # With the default attempt id, this write would also commit files left by a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )

        # Invalidate all cached row counts: the affected partitions are unknown until the write ends.
        self._keep_sizes(row_counts, but=row_counts)
        writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(
            self._data
        )
        written_periods = set(observation.get["periods"])
        self._keep_sizes(row_counts, but={*written_periods, *replaced_periods})
        self._update_catalog(
            written_periods, dropped=set(replaced_periods) - written_periods
        )
        if self.is_new:
            self._set_note("written", True)

    def _swap(
        self, rows: DataFrame, overwrite_mode: str, periods: Collection[date] = ()
    ) -> None:
        """Overwrite the whole table ("static") or only ``periods`` ("dynamic") via a staging copy."""
        rows, observation = observe_metrics(rows, occupied=self._periods())
        staging_copy = files.WorkingCopy(rows, self._folder)
        nonempty_periods = set(observation.get["occupied"])
        emptied_periods = [str(period) for period in set(periods) - nonempty_periods]
        pending = {
            "rows": staging_copy.folder,
            "mode": overwrite_mode,
            "emptied": emptied_periods,
        }
        self._set_note("pending", pending | {"n_periods": len(nonempty_periods)})
        self._finish_pending_swap()
        staging_copy.discard()

    def _finish_pending_swap(self) -> None:
        pending = self._note("pending")
        if not pending:
            return
        self._keep_sizes(self._note("sizes"), but=pending["emptied"])
        # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
        for period in pending["emptied"]:
            empty_df = create_literal_df(self.spark, [], self.schema)
            empty_df.write.mode("overwrite").parquet(self._period_folder(period))
        staged_df = self.spark.read.schema(self.schema).parquet(pending["rows"])
        self._write(staged_df, "overwrite", pending["mode"], pending.get("n_periods"))
        self._set_note("pending", None)

    def _keep_sizes(
        self, row_counts: dict[str, int] | None, but: Collection[str]
    ) -> None:
        if row_counts and but:
            self._set_note(
                "sizes",
                {period: row_counts[period] for period in row_counts.keys() - but},
            )

    def _update_catalog(
        self, added: Collection[date | str], dropped: Collection[str] = ()
    ) -> None:
        changes = [("ADD IF NOT EXISTS", " ", added), ("DROP IF EXISTS", ", ", dropped)]
        for action, separator, periods in changes:
            if periods and self.time_column:
                values = [
                    "null" if period == NULL_PARTITION else f"'{period}'"
                    for period in periods
                ]
                partition_specs = separator.join(
                    f"PARTITION ({PARTITION_COLUMN} = {value})" for value in values
                )
                self.spark.sql(f"ALTER TABLE {self.name} {action} {partition_specs}")
        self.spark.catalog.refreshTable(self.name)

    def _note(self, metadata_key: str) -> object:
        return files.read_json(self.spark, f"{self._folder}/{metadata_key}.json")

    def _set_note(self, metadata_key: str, value: object) -> None:
        files.write_json(self.spark, f"{self._folder}/{metadata_key}.json", value)


def create_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> None:
    """Create a namespace if it does not exist, in ``folder`` or by default in the warehouse."""
    location_clause = "LOCATION {folder}" if folder else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` {location_clause}", folder=folder
    )


def resolve_table_folder(spark: SparkSession, name: str) -> str:
    """Return the folder of ``[namespace.]table``, creating the namespace if needed."""
    name_match = NAME_PATTERN.fullmatch(name)
    if not name_match:
        raise ValueError(f"A table is named 'table' or 'namespace.table', not {name!r}")
    namespace = name_match[1] or spark.catalog.currentDatabase()
    create_namespace(spark, namespace)
    return f"{unquote(spark.catalog.getDatabase(namespace).locationUri)}/{name_match[2].lower()}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a job-maintained table (no metastore required) or any other catalog table.

    Raises ``RuntimeError`` if the table has a pending swap, since rows may be missing.
    """
    folder = resolve_table_folder(spark, name) if NAME_PATTERN.fullmatch(name) else None
    layout = folder and files.read_json(spark, f"{folder}/layout.json")
    if not layout:
        return spark.table(name)
    if files.read_json(spark, f"{folder}/pending.json"):
        raise RuntimeError(
            f"{name} is being rewritten; if its writer was stopped, run that again"
        )
    return (
        spark.read.schema(layout["schema"])
        .parquet(f"{folder}/data")
        .drop(PARTITION_COLUMN)
    )


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's ``_file`` and its row index as a bitmap bucket (``_stretch``) and ``_bit``."""
    metadata = df.metadataColumn("_metadata")
    row_number = metadata["row_index"] + 1
    return df.withColumns(
        {
            "_file": substring_index(metadata["file_path"], "/", -2),
            "_stretch": bitmap_bucket_number(row_number),
            "_bit": bitmap_bit_position(row_number),
        }
    )


def _drop_marked_rows(df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    joined_df = _with_row_positions(df).join(
        broadcast(bitmaps_df), ["_file", "_stretch"], "left"
    )
    byte = substr("_marks", shiftright("_bit", 3).cast("int") + 1, lit(1))
    deletion_bit = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (col("_bit") % 8).cast("int")
    )
    return joined_df.where(~deletion_bit.eqNullSafe(1)).select(df.columns)


def _partition_folder_name(period: Column) -> Column:
    return coalesce(period.cast("string"), lit(NULL_PARTITION))
