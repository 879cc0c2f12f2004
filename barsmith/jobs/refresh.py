"""Incrementally refresh a feature table to keep it in sync with the bar table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barsmith.functions.dates import midnight
from barsmith.jobs.loading import upsert_staged
from barsmith.operators import daysets
from barsmith.operators.feature_updates import (
    get_context_blocks,
    build_block_index,
    feature_changes,
    add_block_column,
    recompute_features,
    rows_to_merge,
)
from barsmith.operators.features import feature_table
from barsmith.operators.skew import JoinSide, materialize_join_side, lookup_join
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.sources import layouts
from barsmith.sources.tables import Table

log = logging.getLogger(__name__)

ACTIONS = ("insert", "update", "delete")


class BarIndex:
    """Block index of each ticker's bars, maintained as ``<features>_index`` by the feature job.

    The first update builds the index from a full scan of the bar table. After that, all writes to
    the bar table must go through the same job, or both the index and the features become stale.
    """

    def __init__(self, bars: Table, features: Table):
        self.bars = bars
        self.table = layouts.BAR_INDEX.beside(features, "index")

    def update(self, changed_bars: DataFrame) -> DataFrame:
        """Reindex the blocks containing the changed bars and return those bars' day set."""
        changed_days = materialize_join_side(daysets.from_bars(changed_bars))
        if self.table.is_new:
            self.table.seed(build_block_index(self.bars.read()))
        else:
            self.table.upsert(
                build_block_index(self.bars_in(changed_days)), daysets.KEY
            )
        return changed_days.rows

    def bars_in(self, blocks: JoinSide) -> DataFrame:
        """Join the given ticker blocks to their bars, reading only the overlapping partitions."""
        block_ids = blocks.rows.select("block").distinct()
        dates = daysets.to_dates(
            block_ids.withColumn("days", lit(2**daysets.BLOCK_DAYS - 1))
        )
        bars_df = self.bars.read_around(
            dates.select(midnight("date").alias("timestamp"))
        )
        return lookup_join(
            add_block_column(bars_df.select(*BAR_COLUMNS)), blocks, daysets.KEY, "inner"
        )


def refresh_features(staged: DataFrame, bars: Table, features: Table) -> dict[str, int]:
    """Upsert staged bars, recompute the affected feature rows and return row counts per action.

    The rows to recompute are derived from the staged rows, not from what the upsert changed, so
    a rerun after a failure between the two table writes still repairs the features.
    """
    if features.is_new:
        features.seed(feature_table(bars.read()))
    index = BarIndex(bars, features)
    load_report = upsert_staged(staged, bars)

    changed_days = index.update(load_report.written)
    context_bars = index.bars_in(
        materialize_join_side(get_context_blocks(index.table.read(), changed_days))
    )
    recomputed, stats = features.stage(recompute_features(context_bars))
    changes = materialize_join_side(
        feature_changes(features.read(stats["periods"]), recomputed, changed_days)
    )
    counts = dict.fromkeys(ACTIONS, 0) | dict(
        changes.rows.groupBy("action").count().collect()
    )
    features.upsert(rows_to_merge(recomputed, changes), BAR_KEY, deleted=col("deleted"))
    log.info("%s: rows per action: %s", features.name, counts)
    return counts
