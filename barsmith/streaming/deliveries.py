"""Upserts that produce the same result regardless of delivery order.

A batch load can assume its data is the most recent. A stream cannot, since files may arrive out of
order. Streamed rows therefore retain ``delivery_id`` and ``quoted_at``, and replace a stored row only
if they have higher precedence. Seed rows have no ``delivery_id`` and the lowest precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from barsmith.operators.bars import (
    with_midnight_timestamp,
    bar_upsert_key,
    deduplicate_daily_bars,
)
from barsmith.schemas import BAR_KEY, BAR_VALUES
from barsmith.session import materialize
from barsmith.sources.tables import Table


def to_seed_bars(bars_df: DataFrame) -> DataFrame:
    """Add null delivery columns so that existing bars can seed a delivered-bars table."""
    return bars_df.withColumns(
        {
            "delivery_id": lit(None).cast("bigint"),
            "quoted_at": lit(None).cast("timestamp"),
        }
    )


def deduplicate_batch(batch_df: DataFrame, delivery_column: str) -> DataFrame:
    """Deduplicate a batch by ticker and day, truncate timestamps to midnight, and materialize it."""
    deduplicated_df = deduplicate_daily_bars(
        batch_df, delivery_column
    ).withColumnRenamed(delivery_column, "delivery_id")
    return materialize(
        with_midnight_timestamp(
            deduplicated_df.withColumn("quoted_at", col("timestamp"))
        )
    )


def upsert_batch(deduplicated_df: DataFrame, table: Table) -> int:
    """Upsert new or higher-precedence rows and return their count. A replayed batch writes nothing."""
    precedence = struct("delivery_id", "quoted_at", *BAR_VALUES)
    existing_df = table.read_around(deduplicated_df).where(isnotnull("delivery_id"))
    joined_df = deduplicated_df.join(
        existing_df.select(*BAR_KEY, precedence.alias("standing")),
        list(BAR_KEY),
        "left",
    )
    upserts_df = joined_df.where(
        isnull("standing") | (precedence > col("standing"))
    ).drop("standing")
    return table.upsert(upserts_df, bar_upsert_key())
