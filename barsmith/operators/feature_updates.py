"""Incremental feature recomputation after bars change, reading only the required history.

Windows are row-based, so dates alone cannot determine which rows a change affects. A small index
provides that information: the number of complete bars per ticker and block of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from barsmith.functions.dates import micros_since_midnight, utc_date
from barsmith.functions.indicators import last_non_null, next_day_label
from barsmith.operators import daysets
from barsmith.operators.features import (
    ANALYSIS_FEATURES,
    FEATURE_TABLE_COLUMNS,
    LONG_WINDOW,
    add_features,
    ticker_series,
    is_scorable,
)
from barsmith.operators.series import running_total
from barsmith.operators.skew import (
    JoinSide,
    lookup_join,
    materialize_if_needed,
    top_per_group,
)
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.session import materialize_with_count

# The current bar, the twenty prior bars for its long window of returns, and one to forward-fill from.
CONTEXT_BARS = LONG_WINDOW + 2


def add_block_column(bars: DataFrame) -> DataFrame:
    """Add ``block``, the block of days containing each bar."""
    return bars.withColumn("block", daysets.date_to_block(utc_date("timestamp")))


def build_block_index(bars: DataFrame) -> DataFrame:
    """Count the bars with both a close and a volume, per ticker and non-empty block."""
    n_complete = count_if(isnotnull("close") & isnotnull("volume")).alias("n_complete")
    counts = add_block_column(bars).groupBy(daysets.KEY).agg(n_complete)
    return counts.withColumn("first_day", daysets.first_day(lit(1)))


def get_context_blocks(index: DataFrame, touched: DataFrame) -> DataFrame:
    """Return the day set ``touched`` plus enough blocks on either side to recompute its features.

    Context-only blocks have null ``days``.
    """
    blocks = lookup_join(
        index, touched.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    flagged = blocks.join(touched.withColumn("touched", lit(True)), daysets.KEY, "left")
    is_required = col("touched")
    for direction, order in [("after", asc("block")), ("before", desc("block"))]:
        window = Window.partitionBy("ticker").orderBy(order)
        flagged = flagged.withColumn("passed", running_total("n_complete", window))
        flagged = flagged.withColumn("at_touch", when(col("touched"), col("passed")))
        n_bars_between = (
            col("passed") - col("n_complete") - last_non_null("at_touch", window)
        )
        flagged = flagged.withColumn(direction, n_bars_between < CONTEXT_BARS)
        is_required |= col(direction)
    return flagged.where(is_required).select(*daysets.KEY, "days")


def get_latest_blocks(index: DataFrame, touched: DataFrame) -> DataFrame:
    """Return the blocks needed for the latest bar's features, for each ticker in ``touched``."""
    blocks = lookup_join(
        index, touched.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    latest_first = Window.partitionBy("ticker").orderBy(desc("block"))
    n_newer = running_total("n_complete", latest_first) - col("n_complete")
    return (
        blocks.withColumn("newer", n_newer)
        .where(col("newer") < CONTEXT_BARS)
        .select(daysets.KEY)
    )


def get_lookback_bars(bars: DataFrame) -> DataFrame:
    """Return the bars needed to compute features for each ticker's latest and future bars.

    These are the last 21 bars and the last non-null close and volume before them. Ranking bars
    separately by which of those two values are null finds all of them in one pass.
    """
    null_flags = {"_no_close": isnull("close"), "_no_volume": isnull("volume")}
    lookback_df = top_per_group(
        bars.withColumns(null_flags),
        ["ticker", *null_flags],
        [desc("timestamp")],
        CONTEXT_BARS,
        "_age",
    )
    return lookback_df.select(bars.columns)


def latest_features(bars: DataFrame) -> DataFrame:
    """Return the features of each ticker's latest bar, with a ``scorable`` flag."""
    latest_df = add_features(materialize_if_needed(get_lookback_bars(bars))).where(
        isnull("next_timestamp")
    )
    return latest_df.select(
        *BAR_KEY, *ANALYSIS_FEATURES, is_scorable().alias("scorable")
    )


def recompute_features(bars: DataFrame) -> DataFrame:
    """Recompute the features and target of every bar that a change may affect, scorable or not.

    Each bar must include ``days``, the mask of changed days in its block. A change affects the
    previous bar (whose target looks ahead), any null closes forward-filled from the changed bar,
    and one long window after those.
    """

    def flag_affected_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("_carried", last_non_null("_changed", window))
        is_affected = bool_or("_carried").over(window.rowsBetween(-LONG_WINDOW, 1))
        return df.withColumn("_in_reach", is_affected)

    is_changed = when(_is_changed_day(), True).when(isnotnull("close"), False)
    flagged = bars.select(*BAR_COLUMNS, is_changed.alias("_changed"))
    series = ticker_series(materialize_if_needed(flagged)).derive(
        flag_affected_rows, before=LONG_WINDOW, after=1, filled=["_changed"]
    )
    affected_df = add_features(series.rows).where("_in_reach")
    return affected_df.withColumn("target", next_day_label()).select(
        *FEATURE_TABLE_COLUMNS
    )


def feature_changes(
    stored: DataFrame, recomputed: DataFrame, touched: DataFrame
) -> DataFrame:
    """Return the keys to insert, update or delete (``action``) to refresh the stored features.

    Each day in the day set ``touched`` now has a single bar at midnight, so its rows at other times
    are deleted. Rows are compared by a 64-bit hash to avoid shuffling their values.
    """
    row_hash = xxhash64(
        *[name for name in FEATURE_TABLE_COLUMNS if name not in BAR_KEY]
    )
    new_hashes = recomputed.select(*BAR_KEY, when(is_scorable(), row_hash).alias("new"))
    old_hashes = stored.select(*BAR_KEY, row_hash.alias("old"))
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changes = (
        new_hashes.join(old_hashes, list(BAR_KEY), "left")
        .where(~col("new").eqNullSafe(col("old")))
        .select(*BAR_KEY, action.alias("action"))
    )

    non_midnight, n_non_midnight = materialize_with_count(
        stored.select(*BAR_KEY).where(micros_since_midnight("timestamp") > 0)
    )
    if not n_non_midnight:
        return changes
    stale_df = lookup_join(
        add_block_column(non_midnight), touched, daysets.KEY, "inner"
    ).where(_is_changed_day())
    deletes = stale_df.select(*BAR_KEY, lit("delete").alias("action"))
    # Rebalance these few rows so they don't add one task per stored file to each downstream stage.
    return changes.unionByName(deletes.hint("rebalance"))


def rows_to_merge(recomputed: DataFrame, changes: JoinSide) -> DataFrame:
    """Build the merge source that applies ``feature_changes``; ``deleted`` rows are tombstones.

    If the changes are too large to broadcast, include all recomputed rows on the changed dates.
    Rewriting some unchanged rows is cheaper than shuffling all of them.
    """
    is_delete = col("action") == "delete"
    source_df = recomputed.where(is_scorable()).withColumn(
        "date", utc_date("timestamp")
    )
    if changes.can_broadcast:
        source_df = lookup_join(source_df, changes, BAR_KEY, "left_semi")
    else:
        dates = (
            changes.rows.where(~is_delete)
            .select(utc_date("timestamp").alias("date"))
            .distinct()
        )
        source_df = lookup_join(source_df, dates, ["date"], "left_semi")
    deletes = changes.rows.where(is_delete).select(*BAR_KEY, lit(True).alias("deleted"))
    upserts = source_df.select(*FEATURE_TABLE_COLUMNS, lit(False).alias("deleted"))
    return upserts.unionByName(deletes, allowMissingColumns=True)


def _is_changed_day() -> Column:
    return col("days").bitwiseAND(daysets.date_to_mask(utc_date("timestamp"))) != 0
