"""Resolve fetch requests to inclusive date ranges (``range_start``, ``range_end``) and bars."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from barsmith.functions.dates import midnight, utc_date
from barsmith.operators import daysets
from barsmith.operators.bars import DAY_KEY, deduplicate_daily_bars
from barsmith.operators.skew import materialize_join_side, lookup_join
from barsmith.schemas import BAR_COLUMNS, BAR_VALUES

DEFAULT_BACKFILL_DAYS = 365
BACKFILL_DAYS_PATTERN = r"\A *\+?(\d{1,5}) *\z"

UPSERT_METRICS = ("rows_inserted", "rows_changed", "rows_unchanged")

# A (ticker, block) pair with more requests than this is salted across several join keys.
REQUESTS_PER_JOIN_KEY = 256


def yesterday(run_date: date) -> date:
    """Return the latest date for which a run can expect a complete bar."""
    return run_date - timedelta(days=1)


def explicit_ranges(requests: DataFrame) -> DataFrame:
    """Return the ranges of requests that specify both a start and an end date."""
    return requests.where(_has_both_dates()).select(
        "request_id",
        "ticker",
        col("start_date").alias("range_start"),
        col("end_date").alias("range_end"),
    )


def resolve_ranges(requests: DataFrame, run_date: date) -> DataFrame:
    """Resolve standalone fetch ranges: explicit dates, else the last N days, else yesterday."""
    days_back = regexp_extract("backfill_days", BACKFILL_DAYS_PATTERN, 1).try_cast(
        "int"
    )
    is_explicit = _has_both_dates()
    rule = (
        when(is_explicit, "explicit")
        .when(days_back > 0, "days_back")
        .otherwise("yesterday")
    )
    implied_start = date_sub(lit(run_date), greatest(days_back, lit(1)))
    ranges = requests.select(
        "request_id",
        "ticker",
        rule.alias("rule"),
        when(is_explicit, col("start_date"))
        .otherwise(implied_start)
        .alias("range_start"),
        when(is_explicit, col("end_date"))
        .otherwise(yesterday(run_date))
        .alias("range_end"),
    )
    length = datediff("range_end", "range_start") + 1
    return ranges.withColumn("n_days", greatest(length, lit(0)))


def ingest_ranges(
    requests: DataFrame,
    bars: DataFrame,
    run_date: date,
    load_all_bars: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return the range to ingest for each request on ``run_date``, omitting up-to-date requests.

    A request needs a backfill if ``backfill_done`` is false, or is null and no bars are stored for
    its ticker. A backfill covers the request's explicit range, defaulting to the past year. All
    other requests need yesterday's bar, unless it is already stored.

    Historical bars are checked only for tickers with a null flag and no bar for yesterday.
    If ``load_all_bars`` is provided to read them, ``bars`` only needs to contain yesterday's bars.
    """
    latest_date = yesterday(run_date)
    start_ts, end_ts = (midnight(lit(day)) for day in (latest_date, run_date))
    latest_bars = bars.where(
        (col("timestamp") >= start_ts) & (col("timestamp") < end_ts)
    )
    flagged = lookup_join(
        requests, _flag_distinct_tickers(latest_bars, "is_current"), ["ticker"]
    )
    unresolved = flagged.where(isnull("backfill_done") & isnull("is_current"))
    unresolved_tickers = materialize_join_side(unresolved.select("ticker").distinct())
    if unresolved_tickers.n_rows:
        history = lookup_join(
            load_all_bars() if load_all_bars else bars,
            unresolved_tickers,
            ["ticker"],
            "left_semi",
        )
        flagged = lookup_join(
            flagged, _flag_distinct_tickers(history, "has_bars"), ["ticker"]
        )
    else:
        flagged = flagged.withColumn("has_bars", lit(False))
    needs_backfill = ~coalesce("backfill_done", "is_current", "has_bars", lit(False))
    start, end = _backfill_range(run_date)
    return flagged.where(needs_backfill | ~coalesce("is_current", lit(False))).select(
        "request_id",
        "ticker",
        when(needs_backfill, "backfill").otherwise("daily").alias("run_mode"),
        when(needs_backfill, start).otherwise(latest_date).alias("range_start"),
        when(needs_backfill, end).otherwise(latest_date).alias("range_end"),
    )


def backfill_ranges(requests: DataFrame, run_date: date) -> DataFrame:
    """Return each request's backfill range: its explicit dates, defaulting to the past year."""
    start, end = _backfill_range(run_date)
    return requests.select(
        "request_id", "ticker", start.alias("range_start"), end.alias("range_end")
    )


def drop_empty_ranges(ranges: DataFrame) -> DataFrame:
    """Keep only the ranges that contain at least one day."""
    return ranges.where(col("range_start") <= col("range_end"))


def date_spine(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per calendar ``date``."""
    return drop_empty_ranges(ranges).withColumn(
        "date", explode(sequence("range_start", "range_end"))
    )


def bars_in_ranges(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each request to the bars for its ticker and date range.

    The join key is the ticker and date block, so a request is compared only with bars near its
    range. Blocks with many requests are salted, and their bars are replicated for each salt value.
    """
    range_blocks = daysets.split_into_blocks(ranges)
    n_salts = ceil(count("*") / REQUESTS_PER_JOIN_KEY).alias("lanes")
    salt_counts = materialize_join_side(range_blocks.groupBy(*daysets.KEY).agg(n_salts))
    salted_requests = lookup_join(
        range_blocks, salt_counts, daysets.KEY, "inner"
    ).select(
        *daysets.KEY,
        pmod(xxhash64("request_id"), "lanes").alias("lane"),
        "request_id",
        "days"
    )
    day = utc_date("timestamp")
    keyed_bars = bars.withColumns(
        {"block": daysets.date_to_block(day), "bit": daysets.date_to_mask(day)}
    )
    replicated_bars = lookup_join(
        keyed_bars, salt_counts, daysets.KEY, "inner"
    ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    return (
        replicated_bars.join(
            materialize_join_side(salted_requests).hinted, [*daysets.KEY, "lane"]
        )
        .where(col("days").bitwiseAND(col("bit")) != 0)
        .select("request_id", *BAR_COLUMNS)
    )


def range_coverage(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Return ``n_bars``, ``first_day`` and ``last_day`` for each request with bars in its range."""
    stored = daysets.from_bars(bars).withColumnRenamed("days", "stored")
    covered_mask = col("days").bitwiseAND(col("stored"))
    return (
        lookup_join(daysets.split_into_blocks(ranges), stored, daysets.KEY, "inner")
        .where(covered_mask != 0)
        .groupBy("request_id")
        .agg(
            daysets.count_days(covered_mask).alias("n_bars"),
            F.min(daysets.first_day(covered_mask)).alias("first_day"),
            F.max(daysets.last_day(covered_mask)).alias("last_day"),
        )
    )


def backfill_outcomes(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Report each request's coverage in the bar table and whether its backfill is done."""
    closes = deduplicate_daily_bars(bars).select(
        "ticker", col("date").alias("last_day"), col("close").alias("last_close")
    )
    coverage = ranges.join(range_coverage(ranges, bars), "request_id", "left")
    return coverage.join(closes, ["ticker", "last_day"], "left").select(
        "request_id",
        "ticker",
        coalesce("n_bars", lit(0)).alias("n_bars"),
        "first_day",
        "last_day",
        "last_close",
        isnotnull("n_bars").alias("backfill_done"),
    )


def range_upsert_metrics(
    ranges: DataFrame, fetched: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute the ``UPSERT_METRICS`` for each request with fetched bars in its range."""
    values = struct(*BAR_VALUES)
    existing = deduplicate_daily_bars(stored).select(*DAY_KEY, values.alias("before"))
    joined = fetched.withColumn("date", utc_date("timestamp")).join(
        existing, list(DAY_KEY), "left"
    )
    conditions = (isnull("before"), values != col("before"), values == col("before"))
    masks = joined.groupBy("ticker", daysets.date_to_block("date").alias("block")).agg(
        *[
            bit_or(when(condition, daysets.date_to_mask("date"))).alias(metric)
            for metric, condition in zip(UPSERT_METRICS, conditions, strict=True)
        ]
    )
    counts = [
        daysets.count_days(col("days").bitwiseAND(col(m))).alias(m)
        for m in UPSERT_METRICS
    ]
    range_blocks = lookup_join(
        daysets.split_into_blocks(ranges), masks, daysets.KEY, "inner"
    )
    return range_blocks.groupBy("request_id").agg(*counts)


def _flag_distinct_tickers(bars: DataFrame, flag_col: str) -> DataFrame:
    return bars.select("ticker").distinct().withColumn(flag_col, lit(True))


def _backfill_range(run_date: date) -> tuple[Column, Column]:
    default_start = run_date - timedelta(days=DEFAULT_BACKFILL_DAYS)
    return (
        when(_has_both_dates(), col("start_date")).otherwise(default_start),
        when(_has_both_dates(), col("end_date")).otherwise(yesterday(run_date)),
    )


def _has_both_dates() -> Column:
    return isnotnull("start_date") & isnotnull("end_date")
