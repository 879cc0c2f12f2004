"""Expected results of the ``staging`` queries, as DuckDB SQL."""

from barsmith.plans.shared_sql import (
    MIDNIGHT_BAR_COLUMNS,
    STAGED_WITH_VALID_KEYS,
    STAGED,
    DEDUPED_STAGED,
    STORED_DAYS,
    deduplicate_daily_bars,
    build_upsert_query,
)

_STAGED_WITH_COUNTS = f"""
    SELECT *, count(*) OVER (PARTITION BY load_id, ticker, timestamp::DATE) AS staged_rows
    FROM ({STAGED})"""
_DEDUPED_PER_LOAD = deduplicate_daily_bars(
    _STAGED_WITH_COUNTS, within="load_id, ticker"
)

DEDUPED_LOADS = (
    f"SELECT load_id, {MIDNIGHT_BAR_COLUMNS}, staged_rows FROM ({_DEDUPED_PER_LOAD})"
)

BARS_AFTER_UPSERT = build_upsert_query(DEDUPED_STAGED)

LOAD_STATS = f"""
    WITH deliveries AS (
        SELECT load_id,
            stored.ticker IS NULL
                AND load_id = min(load_id) OVER (PARTITION BY ticker, date) AS is_new
        FROM ({_DEDUPED_PER_LOAD}) LEFT JOIN ({STORED_DAYS}) stored USING (ticker, date)),
    effects AS (
        SELECT load_id, count(*) FILTER (is_new) AS inserted,
            count(*) FILTER (NOT is_new) AS updated
        FROM deliveries GROUP BY load_id),
    loads AS (
        SELECT load_id, count(*) AS rows_loaded,
            count(*) FILTER (ticker IS NULL OR timestamp IS NULL) AS rows_rejected
        FROM staged_bars GROUP BY load_id)
    SELECT loads.*, coalesce(inserted, 0) AS rows_inserted, coalesce(updated, 0) AS rows_updated,
        (SELECT count(*) FROM ({STORED_DAYS}))
            + sum(coalesce(inserted, 0)) OVER (ORDER BY load_id)::BIGINT AS rows_total
    FROM loads LEFT JOIN effects USING (load_id)"""

REVISION_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM ({_DEDUPED_PER_LOAD})
        QUALIFY [open, close, volume] IS DISTINCT FROM
            lag([open, close, volume]) OVER (PARTITION BY ticker, date ORDER BY load_id))
    SELECT ticker, date, row_number() OVER bar::INT AS version_no, open, close, volume, load_id,
        lead(load_id) OVER bar AS replaced_by
    FROM changes WINDOW bar AS (PARTITION BY ticker, date ORDER BY load_id)"""

_STAGED_AS_OF = (
    f"SELECT * FROM ({STAGED}) WHERE loaded_at <= TIMESTAMP '2025-06-02 14:30:00'"
)

BARS_AS_OF = f"""
    SELECT ticker, date::TIMESTAMP AS timestamp, k.open, k.close, k.volume, k.load_id,
        [k.open, k.close, k.volume] IS DISTINCT FROM [w.open, w.close, w.volume] AS revised_later
    FROM ({deduplicate_daily_bars(_STAGED_AS_OF, "load_id")}) k JOIN ({DEDUPED_STAGED}) w USING (ticker, date)"""

CONFLICTS = f"""
    SELECT load_id, ticker, timestamp::DATE AS date, count(*) AS staged_rows,
        count(DISTINCT [open, close, volume]) AS n_variants,
        min(close) AS min_close, max(close) AS max_close,
        min(volume) AS min_volume, max(volume) AS max_volume
    FROM ({STAGED_WITH_VALID_KEYS}) GROUP BY 1, 2, 3 HAVING n_variants > 1"""

LATENESS = f"""
    WITH arrivals AS (
        SELECT ticker, timestamp::DATE AS date, min(loaded_at) AS arrival,
            (arrival::DATE - date)::INT AS delay
        FROM ({STAGED_WITH_VALID_KEYS}) GROUP BY 1, 2)
    SELECT date, count(*) AS n_bars,
        count(*) FILTER (arrival > date + 1 + TIME '14:30:00') AS n_late,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
        list(delay ORDER BY delay)[(19 * count(*) + 19) // 20] AS p95_delay,
        max(delay) AS max_delay
    FROM arrivals GROUP BY date"""

EXACT_COVERAGE = f"""
    WITH marked AS (
        SELECT loaded_at::DATE AS load_day, ticker, timestamp::DATE AS date,
            row_number() OVER (
                PARTITION BY ticker, timestamp::DATE ORDER BY loaded_at) = 1 AS is_first
        FROM ({STAGED_WITH_VALID_KEYS}))
    SELECT load_day, count(*) AS staged_rows, count(DISTINCT ticker) AS n_tickers,
        count(DISTINCT (ticker, date)) AS n_bars,
        sum(count(*) FILTER (is_first)) OVER (ORDER BY load_day)::BIGINT AS n_bars_so_far
    FROM marked GROUP BY load_day"""
