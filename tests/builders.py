"""Helpers for building test input."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.operators.skew import (
    BROADCAST_SETTING,
    ROWS_PER_TASK_SETTING,
    SMALL_INPUT_SETTING,
)
from barsmith.session import create_literal_df
from barsmith.sources.tables import Table, resolve_table_folder

# Settings that force small inputs to use the query plans for skewed keys and large joins.
TINY_TASK_SETTINGS = {ROWS_PER_TASK_SETTING: "45", SMALL_INPUT_SETTING: "0"}
NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a job being killed at a chosen point."""


def stop(*_args, **_kwargs):
    raise Stopped


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_bars_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, schemas.BARS)


def make_responses_df(spark: SparkSession, bars: list[tuple]) -> DataFrame:
    """Build one response per bar, with increasing IDs and the bar's timestamp as the fetch time."""
    rows = [
        (i, ticker, ts, [(round(ts.timestamp() * 1000), *values)])
        for i, (ticker, ts, *values) in enumerate(bars)
    ]
    return create_literal_df(spark, rows, schemas.PROVIDER_RESPONSES)


def make_weekday_driven_bars(
    ticker: str, length: int, rises: bool = True
) -> list[tuple]:
    """Generate daily bars whose close rises (or falls) exactly after Mondays and Tuesdays."""
    rng, close, rows = Random(ticker), 1000.0, []
    for i in range(length):
        day = parse_utc("2025-06-30") - timedelta(days=length - 1 - i)
        price_change = rng.uniform(0.1, 1) * (
            1 if (day.weekday() in (1, 2)) == rises else -1
        )
        rows.append(
            (ticker, day, close, close + price_change, float(rng.randint(1, 99)))
        )
        close += price_change
    return rows


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def list_data_files(table: Table) -> set[Path]:
    return set(
        to_local_path(resolve_table_folder(table.spark, table.name)).glob(
            "data/**/*.parquet"
        )
    )


def read_csv_lines(folder: str) -> list[str]:
    """Return the shared header followed by the data lines of all CSV files, in filename order."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(to_local_path(folder).glob("*.csv"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]
