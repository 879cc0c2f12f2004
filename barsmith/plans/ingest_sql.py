"""Expected results of the ``ingest`` queries, as DuckDB SQL."""

from barsmith.plans.coverage_sql import INGEST_RANGES, RESOLVED_RANGES, ingest_ranges
from barsmith.plans.shared_sql import (
    MIDNIGHT_BAR_COLUMNS,
    BARS,
    EXPLICIT_RANGES,
    STORED_DAYS,
    TODAY,
    FINITE_VALUE_COLUMNS,
    deduplicate_daily_bars,
    build_upsert_query,
    to_naive_utc,
)

_TRUNCATED_VOLUME = "coalesce(trunc(volume), 0)"

DELIVERED_BARS = f"""
    SELECT response_id, bar_no::INT AS bar_no, {to_naive_utc("fetched_at")} AS fetched_at, ticker,
        make_timestamp(timestamp * 1000) AS timestamp, {FINITE_VALUE_COLUMNS}
    FROM (
        SELECT response_id, fetched_at, ticker, generate_subscripts(results, 1) AS bar_no,
            unnest(results, max_depth := 2)
        FROM provider_responses) element
    WHERE element.timestamp IS NOT NULL"""
BARS_WITH_INTEGER_VOLUME = f"""
    SELECT * REPLACE (coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume)
    FROM ({DELIVERED_BARS})"""
_LOADABLE_BARS = (
    f"SELECT * REPLACE ({_TRUNCATED_VOLUME} AS volume) FROM ({DELIVERED_BARS})"
)


def _fetched_bars_query(bars_query: str, ranges_query: str) -> str:
    in_range_query = f"""
        SELECT b.* FROM ({bars_query}) b SEMI JOIN ({ranges_query}) r
        ON b.ticker = r.ticker AND b.timestamp::DATE BETWEEN range_start AND range_end"""
    return deduplicate_daily_bars(in_range_query, "response_id")


NORMALIZED_BARS = (
    f"SELECT ticker, timestamp, open, close, volume FROM ({BARS_WITH_INTEGER_VOLUME})"
)

DATED_BARS = f"SELECT ticker, timestamp::DATE AS date, open, close, volume FROM ({DELIVERED_BARS})"

FETCHED_BARS = f"""
    SELECT ticker, timestamp, open, close, volume
    FROM ({_fetched_bars_query(BARS_WITH_INTEGER_VOLUME, RESOLVED_RANGES)})"""

FETCHED_DATED_BARS = f"""
    SELECT ticker, date, open, close, volume FROM ({_fetched_bars_query(DELIVERED_BARS, EXPLICIT_RANGES)})"""

BARS_AFTER_INGEST = build_upsert_query(
    _fetched_bars_query(_LOADABLE_BARS, INGEST_RANGES)
)

_BACKFILL_RANGES = f"""
    SELECT request_id, ticker, coalesce(range_start, {TODAY} - 365) AS range_start,
        coalesce(range_end, {TODAY} - 1) AS range_end
    FROM ingest_requests LEFT JOIN ({EXPLICIT_RANGES}) USING (request_id, ticker)"""

BACKFILL_OUTCOMES = f"""
    WITH ranges AS ({_BACKFILL_RANGES})
    SELECT request_id, r.ticker, count(date) AS n_bars, min(date) AS first_day,
        max(date) AS last_day,
        arg_max_null(close, date) AS last_close, count(date) > 0 AS backfill_done
    FROM ranges r LEFT JOIN ({_fetched_bars_query(_LOADABLE_BARS, "FROM ranges")}) b
    ON b.ticker = r.ticker AND date BETWEEN range_start AND range_end
    GROUP BY request_id, r.ticker"""

_EARLY_DELIVERIES = f"FROM ({_LOADABLE_BARS}) WHERE fetched_at < {TODAY} - 6"

RESUBMISSION_OUTCOMES = f"""
    WITH first_table AS MATERIALIZED ({_fetched_bars_query(_EARLY_DELIVERIES, _BACKFILL_RANGES)}),
        flags AS (
            SELECT request_id, count(date) > 0 AS was_done
            FROM ({_BACKFILL_RANGES}) r LEFT JOIN first_table b
            ON b.ticker = r.ticker AND date BETWEEN range_start AND range_end GROUP BY request_id),
        resubmitted AS (
            SELECT * REPLACE (coalesce(backfill_done, was_done) AS backfill_done)
            FROM ingest_requests JOIN flags USING (request_id)),
        first_days AS (SELECT ticker, date FROM first_table),
        needed AS (
            SELECT request_id, s.date IS NULL AS is_new,
                (p.open, p.close, p.volume) IS DISTINCT FROM (s.open, s.close, s.volume) AS differs
            FROM ({ingest_ranges("resubmitted", "first_days", TODAY)}) r
            JOIN ({deduplicate_daily_bars(_LOADABLE_BARS, "response_id")}) p
            ON p.ticker = r.ticker AND p.date BETWEEN range_start AND range_end
            LEFT JOIN first_table s ON s.ticker = p.ticker AND s.date = p.date)
    SELECT request_id, ticker,
        CASE WHEN r.backfill_done THEN 'daily' WHEN was_done THEN 'forced' ELSE 'backfill' END
            AS run_mode,
        count(*) FILTER (is_new) AS rows_inserted,
        count(*) FILTER (differs AND NOT is_new) AS rows_changed,
        count(*) FILTER (NOT differs AND NOT is_new) AS rows_unchanged,
        was_done OR (NOT r.backfill_done AND count(is_new) > 0) AS backfill_done
    FROM resubmitted r LEFT JOIN needed USING (request_id)
    GROUP BY request_id, ticker, r.backfill_done, was_done"""

_NAMED_RANGE = f"""
    SELECT 'IDXALL' AS ticker, {TODAY} - 365 AS range_start, {TODAY} - 1 AS range_end"""
_NAMED_BARS = f"""
    SELECT b.* REPLACE (volume::DOUBLE AS volume),
        if(s.date IS NULL, 'inserted', 'updated') AS action
    FROM ({_fetched_bars_query(BARS_WITH_INTEGER_VOLUME, _NAMED_RANGE)}) b
    LEFT JOIN ({STORED_DAYS}) s ON s.ticker = b.ticker AND s.date = b.date"""

BARS_AFTER_NAMED_LOAD = f"""
    SELECT * REPLACE (coalesce(action, 'kept') AS action)
    FROM ({build_upsert_query(_NAMED_BARS, "action")})"""

_HISTORY_RANGES = f"""
    SELECT ticker, min(date) AS range_start, max(date) AS range_end
    FROM ({STORED_DAYS}) GROUP BY ticker"""

REPAIRED_BARS = f"""
    SELECT {MIDNIGHT_BAR_COLUMNS}
    FROM ({_fetched_bars_query(_LOADABLE_BARS, _HISTORY_RANGES)}) ANTI JOIN ({STORED_DAYS}) USING (ticker, date)"""

PROVIDER_RECONCILIATION = f"""
    SELECT ticker, date, if(s.ticker IS NULL, 'missing', 'differs') AS status,
        p.open AS provider_open, p.close AS provider_close, p.volume AS provider_volume,
        s.open AS stored_open, s.close AS stored_close, s.volume AS stored_volume
    FROM ({deduplicate_daily_bars(_LOADABLE_BARS, "response_id")}) p
    LEFT JOIN ({deduplicate_daily_bars(f"SELECT * REPLACE ({_TRUNCATED_VOLUME} AS volume) FROM ({BARS})")}) s
    USING (ticker, date)
    WHERE p.open IS DISTINCT FROM s.open OR p.close IS DISTINCT FROM s.close
        OR p.volume IS DISTINCT FROM s.volume"""


def _daily_run(run: int, today: str) -> str:
    """Build the CTEs for one daily load from the previous run's stored days and requests."""
    prev_days = f"days_{run - 1}"
    prev_requests = f"requests_{run - 1}"
    available_bars = f"FROM loadable WHERE fetched_at::DATE <= {today}"
    return f"""
        plan_{run} AS MATERIALIZED ({ingest_ranges(prev_requests, prev_days, today)}),
        found_{run} AS MATERIALIZED (
            SELECT ticker, date FROM ({_fetched_bars_query(available_bars, f"FROM plan_{run}")})),
        days_{run} AS MATERIALIZED (FROM {prev_days} UNION FROM found_{run}),
        requests_{run} AS MATERIALIZED (
            SELECT * REPLACE (if(request_id IN (
                SELECT request_id FROM plan_{run} JOIN found_{run} USING (ticker)
                WHERE run_mode = 'backfill' AND date BETWEEN range_start AND range_end
            ), true, backfill_done) AS backfill_done)
            FROM {prev_requests}),
        log_{run} AS (
            SELECT {today} AS run_date,
                count(*) FILTER (run_mode = 'backfill') AS backfill_requests,
                count(*) FILTER (run_mode = 'daily') AS daily_requests,
                (SELECT count(*) FROM (FROM found_{run} EXCEPT FROM {prev_days})) AS rows_inserted,
                (SELECT count(*) FROM (FROM found_{run} INTERSECT FROM {prev_days})) AS rows_updated,
                (SELECT count(*) FROM days_{run}) AS rows_total
            FROM plan_{run})"""


_RUNS = range(1, 8)

WEEK_OF_RUNS = f"""
    WITH loadable AS MATERIALIZED ({_LOADABLE_BARS}),
        days_0 AS MATERIALIZED ({STORED_DAYS}),
        requests_0 AS (FROM ingest_requests),
        {",".join(_daily_run(run, f"({TODAY} - {len(_RUNS) - run})") for run in _RUNS)}
    {" UNION ALL ".join(f"SELECT * FROM log_{run}" for run in _RUNS)}"""
