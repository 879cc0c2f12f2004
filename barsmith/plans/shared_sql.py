"""Shared DuckDB SQL fragments used to define the expected query results.

The SQL favours readability over speed: whole-series windows, range joins, ``row_number``.
"""

TODAY = "DATE '2025-07-01'"
YESTERDAY = f"({TODAY} - 1)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def to_naive_utc(expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def deduplicate_daily_bars(
    source_query: str, sequence_col: str = "", within: str = "ticker"
) -> str:
    """Build SQL for the latest row per ``within`` and date, ranked by ``sequence_col`` first."""
    order_cols = [sequence_col] * bool(sequence_col) + [
        "timestamp",
        "open",
        "close",
        "volume",
    ]
    return f"""
        SELECT *, timestamp::DATE AS date FROM ({source_query})
        WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {within}, timestamp::DATE
            ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in order_cols)}) = 1"""


FINITE_VALUE_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in ("open", "close", "volume")
)
MIDNIGHT_BAR_COLUMNS = "ticker, date::TIMESTAMP AS timestamp, open, close, volume"

BARS = f"SELECT ticker, {to_naive_utc('timestamp')} AS timestamp, {FINITE_VALUE_COLUMNS} FROM daily_bars"
STORED_DAYS = f"SELECT DISTINCT ticker, timestamp::DATE AS date FROM ({BARS})"

STAGED = f"""
    SELECT load_id, {to_naive_utc("loaded_at")} AS loaded_at,
        ticker, {to_naive_utc("timestamp")} AS timestamp, {FINITE_VALUE_COLUMNS}
    FROM staged_bars"""
STAGED_WITH_VALID_KEYS = (
    f"SELECT * FROM ({STAGED}) WHERE ticker IS NOT NULL AND timestamp IS NOT NULL"
)
DEDUPED_STAGED = deduplicate_daily_bars(STAGED, "load_id")


def build_upsert_query(updates_query: str, extra: str = "") -> str:
    """Build SQL for the bar table after upserting deduplicated bars with their ``extra`` column."""
    return f"""
        WITH winners AS ({updates_query})
        SELECT {MIDNIGHT_BAR_COLUMNS}, {extra} FROM winners
        UNION ALL BY NAME
        SELECT b.* FROM ({BARS}) b
        ANTI JOIN winners w ON b.ticker = w.ticker AND b.timestamp::DATE = w.date"""


def _rolling(agg_func: str, column: str, n_rows: int) -> str:
    frame = f"OVER (series ROWS {n_rows - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {n_rows} THEN {agg_func}({column}) {frame} END"


def _pct_change(column: str, periods: int) -> str:
    return f"{column} / nullif(lag({column}, {periods}) OVER series, 0) - 1"


def build_features_query(
    source_query: str,
    partition_by: str = "ticker",
    order_by: str = "timestamp",
    daily_return: str = "{derived}",
) -> str:
    """Build SQL that adds all features. ``daily_return`` is a template wrapping ``{derived}``."""
    window = f"WINDOW series AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""
        WITH filled AS (
            SELECT *,
                last_value(close IGNORE NULLS) OVER series AS known_close,
                last_value(volume IGNORE NULLS) OVER series AS known_volume
            FROM ({source_query}) {window}),
        changes AS (
            SELECT *,
                {daily_return.format(derived=_pct_change("known_close", 1))} AS daily_return,
                {_pct_change("known_close", 5)} AS momentum_5d,
                {_pct_change("known_volume", 1)} AS volume_change_1d,
                {_rolling("avg", "close", 5)} AS ma5,
                {_rolling("avg", "close", 20)} AS ma20,
                {_rolling("avg", "volume", 20)} AS volume_ma20
            FROM filled {window})
        SELECT *,
            lag(daily_return) OVER series AS return_lag1,
            lead(daily_return) OVER series AS next_return,
            {_rolling("stddev_samp", "daily_return", 5)} AS volatility_5d,
            {_rolling("stddev_samp", "daily_return", 20)} AS volatility_20d,
            coalesce(close - ma20 > 1e-9, false)::INT AS price_above_ma20,
            ma5 - ma20 AS ma5_ma20_diff,
            volume / nullif(volume_ma20, 0) AS volume_ratio_20,
            (isodow(timestamp) - 1)::INT AS weekday,
            day(timestamp)::INT AS day_of_month
        FROM changes {window}"""


BARS_WITH_FEATURES = build_features_query(BARS)
FEATURE_COLUMNS = """return_lag1, volatility_5d, volatility_20d, momentum_5d, price_above_ma20,
    ma5_ma20_diff, volume_ratio_20, volume_change_1d, weekday, day_of_month"""
IS_SCORABLE = (
    f"(open + close + volume + {FEATURE_COLUMNS.replace(',', ' +')}) IS NOT NULL"
)
NEXT_DAY_TARGET = "(next_return > 0)::INT"
SAME_DAY_TARGET = "coalesce(daily_return > 0, false)::INT"

WIN_RATE_AGGREGATES = """
    count(*) FILTER (close > open) AS wins, count(*) - wins AS losses,
    100 * wins / nullif(count(*), 0) AS win_rate"""

EXPLICIT_RANGES = """
    SELECT request_id, ticker, start_date AS range_start, end_date AS range_end
    FROM ingest_requests WHERE start_date IS NOT NULL AND end_date IS NOT NULL"""
