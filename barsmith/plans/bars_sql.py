"""DuckDB reference SQL for the queries in ``bars``."""

from barsmith.plans.shared_sql import BARS, EXPLICIT_RANGES, STAGED, TODAY

CLEAN_BARS = BARS

STAGED_BAR_COLUMNS = f"SELECT ticker, timestamp, open, close, volume FROM ({STAGED})"

BARS_WITH_STAGED_APPENDED = f"{BARS} UNION ALL {STAGED_BAR_COLUMNS}"

SORTED_BARS = f"SELECT * FROM ({BARS}) ORDER BY ticker, timestamp"

LATEST_BARS = f"""
    SELECT *, row_number() OVER (ORDER BY timestamp DESC, ticker)::INT AS recency
    FROM ({BARS}) QUALIFY recency <= 2000"""

LATEST_BARS_PER_TICKER = f"""
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timestamp DESC)::INT AS recency
    FROM ({BARS}) QUALIFY recency <= 1000"""

BARS_IN_REQUESTED_RANGES = f"""
    SELECT r.request_id, b.*
    FROM ({EXPLICIT_RANGES}) r
    JOIN ({BARS}) b ON b.ticker = r.ticker
        AND b.timestamp::DATE BETWEEN range_start AND range_end"""

ISO_TIMESTAMPS = f"""
    SELECT ticker, replace(timestamp::VARCHAR, ' ', 'T') || 'Z' AS iso_text, timestamp
    FROM ({BARS})"""

BAR_DAYS = f"""
    SELECT ticker, timestamp, timestamp::DATE AS date, timestamp::DATE::TIMESTAMP AS midnight
    FROM ({BARS})"""

BARS_WITH_LOAD_DATE = f"SELECT *, {TODAY} AS load_date FROM ({BARS})"

SORTED_BAR_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY ticker, timestamp) AS row_no, ticker,
        strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text, open, close, volume
    FROM ({BARS})"""
