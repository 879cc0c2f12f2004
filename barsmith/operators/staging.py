"""Reports on staging loads: row counts, revisions, conflicts and late-arriving data.

Loads are ordered by ``load_id``. Rows with a null ticker or timestamp are ignored, except where
they are counted as rejected.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    every,
    isnotnull,
    lag,
    lead,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from barsmith.functions.dates import midnight, utc_date
from barsmith.operators.bars import (
    DAY_KEY,
    bar_upsert_key,
    clean_deliveries,
    has_key,
    precedence,
)
from barsmith.operators.series import Series, running_total
from barsmith.operators.skew import GroupsBySize, materialize_if_needed
from barsmith.schemas import BAR_VALUES

# Scoring runs at 14:30 UTC on the day after the bar date.
SCORING_DELAY = timedelta(days=1, hours=14, minutes=30)

# Sketches retain 2**14 hashes, for a standard error of 0.8%.
SKETCH_BITS = 14


def deduplicate_per_load(staged: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per load, ticker and ``date``.

    ``staged_rows`` is the row count before deduplication.
    """
    return (
        clean_deliveries(staged)
        .groupBy(*DAY_KEY, "load_id")
        .agg(F.max(precedence()).alias("best"), count("*").alias("staged_rows"))
        .select("load_id", *DAY_KEY, "best.*", "staged_rows")
    )


def load_stats(staged: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the metrics that merging the loads in order would report, without merging them.

    A ticker-day missing from the table counts as an insert for the first load that contains it;
    every other delivery of a ticker-day counts as an update.
    """
    key_counts = staged.groupBy(
        "load_id", "ticker", utc_date("timestamp").alias("date")
    ).count()
    has_valid_key = isnotnull("ticker") & isnotnull("date")
    load_counts = key_counts.groupBy("load_id").agg(
        F.sum("count").alias("rows_loaded"),
        F.sum(when(has_valid_key, 0).otherwise(col("count"))).alias("rows_rejected"),
        count_if(has_valid_key).alias("ticker_days"),
    )

    # Existing ticker-days are attributed to a null load_id, which sorts before every real load.
    combined = clean_deliveries(staged.unionByName(bars, allowMissingColumns=True))
    first_load_id = when(every(isnotnull("load_id")), F.min("load_id"))
    inserts = (
        combined.groupBy(*DAY_KEY)
        .agg(first_load_id.alias("load_id"))
        .groupBy("load_id")
        .agg(count("*").alias("rows_inserted"))
    )

    def add_running_total(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("rows_total", running_total("rows_inserted", window))

    loads = materialize_if_needed(
        load_counts.join(inserts, "load_id", "full").fillna({"rows_inserted": 0})
    )
    totals = (
        Series.of(loads, [], ["load_id"])
        .derive(add_running_total, summed=["rows_inserted"])
        .rows
    )
    return totals.where(isnotnull("load_id")).select(
        "load_id",
        "rows_loaded",
        "rows_rejected",
        "rows_inserted",
        (col("ticker_days") - col("rows_inserted")).alias("rows_updated"),
        "rows_total",
    )


def revision_history(staged: DataFrame) -> DataFrame:
    """Build the version history of each bar. An unchanged redelivery does not create a version.

    A single shuffle on the bar key serves both the per-load deduplication and the window over
    loads. Only bars with too many rows for one task are pre-aggregated by load.
    """
    values = struct(*BAR_VALUES)

    def deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_per_load(df).select(*DAY_KEY, "load_id", *BAR_VALUES)

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_unchanged = values.eqNullSafe(lag(values).over(window))
        return df.withColumn("changed", (~is_unchanged).cast("bigint"))

    def add_version_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "version_no": running_total("changed", window).cast("int"),
                "replaced_by": lead("load_id").over(window),
            }
        )

    bar_series = Series.of(clean_deliveries(staged), DAY_KEY, ["load_id"])
    regular, skewed = bar_series.groups
    deduplicated = GroupsBySize(
        deduplicate(regular.repartition(*bar_upsert_key())),
        None if skewed is None else materialize_if_needed(deduplicate(skewed)),
    )
    versions = (
        replace(bar_series, groups=deduplicated)
        .derive(flag_changes, before=1)
        .where(col("changed") == 1)
        .derive(add_version_columns, after=1, summed=["changed"])
    )
    return versions.rows.select(
        *DAY_KEY, "version_no", *BAR_VALUES, "load_id", "replaced_by"
    )


def bars_as_of(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of the bars as of ``cutoff``, flagging those revised by a later load."""
    candidate = precedence("load_id")
    grouped = clean_deliveries(staged).groupBy(*DAY_KEY)
    versions = grouped.agg(
        F.max(when(col("loaded_at") <= cutoff, candidate)).alias("known"),
        F.max(candidate).alias("final"),
    )

    def get_values(struct_col: str) -> list[Column]:
        return [col(f"{struct_col}.{name}") for name in BAR_VALUES]

    return versions.where(isnotnull("known")).select(
        "ticker",
        midnight("date").alias("timestamp"),
        *get_values("known"),
        "known.load_id",
        (struct(*get_values("known")) != struct(*get_values("final"))).alias(
            "revised_later"
        ),
    )


def find_conflicts(staged: DataFrame) -> DataFrame:
    """Find ticker-days with conflicting bar values within a single load."""
    variants = (
        clean_deliveries(staged).groupBy("load_id", *DAY_KEY, *BAR_VALUES).count()
    )
    return (
        variants.groupBy("load_id", *DAY_KEY)
        .agg(
            F.sum("count").alias("staged_rows"),
            count("*").alias("n_variants"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .where(col("n_variants") > 1)
    )


def arrival_delay_stats(
    staged: DataFrame, late_threshold: timedelta = SCORING_DELAY
) -> DataFrame:
    """Compute first-arrival delays in days and the number of late bars for each bar date.

    A bar is late if it arrives more than ``late_threshold`` after the start of its date. Exact
    percentiles come from a histogram of whole-day delays, which stays small for any ticker count.
    """
    arrivals = (
        clean_deliveries(staged)
        .groupBy(*DAY_KEY)
        .agg(F.min("loaded_at").alias("arrival"))
    )
    delay_micros = unix_micros("arrival") - unix_micros(midnight("date"))
    delay_days = datediff(utc_date("arrival"), "date").alias("delay")
    histogram = arrivals.groupBy("date", delay_days).agg(
        count("*").alias("bars"),
        count_if(delay_micros > late_threshold // timedelta(microseconds=1)).alias(
            "late"
        ),
    )
    date_window = Window.partitionBy("date")
    cumulative = histogram.withColumns(
        {
            "reached": running_total("bars", date_window.orderBy("delay")),
            "total": F.sum("bars").over(date_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col("delay")))

    return cumulative.groupBy("date").agg(
        F.sum("bars").alias("n_bars"),
        F.sum("late").alias("n_late"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def approx_coverage(staged: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per load day, plus the cumulative distinct bar count.

    Theta sketches retain the smallest hashes of a set, so duplicates and row order do not affect
    the estimates. Only sketches are shuffled, and the cumulative union reads one per calendar day.
    """
    bar_hash = xxhash64("ticker", utc_date("timestamp"))
    daily_sketches = (
        staged.where(has_key())
        .groupBy(utc_date("loaded_at").alias("load_day"))
        .agg(
            count("*").alias("staged_rows"),
            theta_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("tickers"),
            theta_sketch_agg(bar_hash, SKETCH_BITS).alias("bars"),
        )
    )
    cumulative_sketch = theta_union_agg("bars", SKETCH_BITS).over(
        Window.orderBy("load_day")
    )
    return daily_sketches.select(
        "load_day",
        "staged_rows",
        theta_sketch_estimate("tickers").alias("n_tickers"),
        theta_sketch_estimate("bars").alias("n_bars"),
        theta_sketch_estimate(cumulative_sketch).alias("n_bars_so_far"),
    )
