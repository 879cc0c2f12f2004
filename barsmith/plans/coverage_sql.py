"""DuckDB reference SQL for the queries in ``coverage``."""

from barsmith.plans.shared_sql import STORED_DAYS, TODAY, YESTERDAY


def ingest_ranges(requests: str, stored_days: str, today: str) -> str:
    """Build SQL for the run mode and date range of requests that need a backfill or yesterday's bar."""
    return f"""
        WITH modes AS (
            SELECT *, NOT coalesce(backfill_done, is_stored) AS backfills,
                backfills AND start_date IS NOT NULL AND end_date IS NOT NULL AS explicit
            FROM (
                SELECT *, ticker IN (SELECT ticker FROM {stored_days}) AS is_stored
                FROM {requests}))
        SELECT request_id, ticker, if(backfills, 'backfill', 'daily') AS run_mode,
            if(explicit, start_date, {today} - if(backfills, 365, 1)) AS range_start,
            if(explicit, end_date, {today} - 1) AS range_end
        FROM modes
        WHERE backfills
            OR ticker NOT IN (SELECT ticker FROM {stored_days} WHERE date = {today} - 1)"""


def _date_series(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


RESOLVED_RANGES = f"""
    WITH settings AS (
        SELECT *, start_date IS NOT NULL AND end_date IS NOT NULL AS explicit,
            CASE WHEN regexp_full_match(trim(backfill_days, ' '), '[+]?[0-9]{{1,5}}')
                THEN backfill_days::INT ELSE 0 END AS n
        FROM ingest_requests)
    SELECT request_id, ticker,
        CASE WHEN explicit THEN 'explicit' WHEN n > 0 THEN 'days_back' ELSE 'yesterday' END AS rule,
        if(explicit, start_date, {TODAY} - greatest(n, 1)) AS range_start,
        if(explicit, end_date, {YESTERDAY}) AS range_end,
        greatest(range_end - range_start + 1, 0)::INT AS n_days
    FROM settings"""

DATE_SPINE = f"""
    SELECT request_id, ticker, {_date_series("range_start", "range_end")} AS date
    FROM ({RESOLVED_RANGES})"""

EXISTING_DATES = f"""
    SELECT * FROM ({STORED_DAYS}) WHERE ticker IN (SELECT ticker FROM ingest_requests)"""

MISSING_DATES = f"SELECT ticker, date FROM ({DATE_SPINE}) EXCEPT {STORED_DAYS}"

INGEST_RANGES = f"""
    SELECT * FROM ({ingest_ranges("ingest_requests", f"({STORED_DAYS})", TODAY)})
    WHERE range_start <= range_end"""

_CALENDAR = f"""
    SELECT ticker, date, stored.ticker IS NOT NULL AS present,
        isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM market_holidays) AS trading
    FROM (
        SELECT ticker, {_date_series("min(date)", "max(date)")} AS date
        FROM ({STORED_DAYS}) GROUP BY ticker)
    LEFT JOIN ({STORED_DAYS}) stored USING (ticker, date)"""

COVERAGE_REPORT = f"""
    WITH histories AS (
        SELECT ticker, count(*) FILTER (present) AS days_present,
            min(date) AS first_day, max(date) AS last_day,
            count(*) FILTER (NOT present) AS missing_days,
            count(*) FILTER (NOT present AND trading) AS missing_trading_days
        FROM ({_CALENDAR}) GROUP BY ticker)
    SELECT ticker, r.ticker IS NOT NULL AS requested, coalesce(days_present, 0) AS days_present,
        first_day, last_day, missing_days, missing_trading_days,
        ({YESTERDAY} - last_day)::INT AS days_behind
    FROM histories FULL JOIN (SELECT DISTINCT ticker FROM ingest_requests) r USING (ticker)"""

GAP_RANGES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, present ORDER BY date) AS island
        FROM ({_CALENDAR}) WHERE trading)
    SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS trading_days
    FROM numbered WHERE NOT present GROUP BY ticker, island"""
