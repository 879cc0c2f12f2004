"""Expected results of the ``streams`` queries after all input has arrived, as DuckDB SQL."""

from barsmith.plans.csv_files_sql import DEDUPLICATED_FILE_BARS
from barsmith.plans.evaluation_sql import PREDICTION_LOG
from barsmith.plans.ingest_sql import DELIVERED_BARS
from barsmith.plans.shared_sql import (
    BARS_WITH_FEATURES,
    FEATURE_COLUMNS,
    STAGED_WITH_VALID_KEYS,
    NEXT_DAY_TARGET,
    IS_SCORABLE,
    DEDUPED_STAGED,
    WIN_RATE_AGGREGATES,
    YESTERDAY,
    deduplicate_daily_bars,
    build_features_query,
    build_upsert_query,
)
from barsmith.plans.staging_sql import BARS_AFTER_UPSERT

BARS_WITH_SOURCE_FILE = build_upsert_query(DEDUPLICATED_FILE_BARS, extra="file_id")

DISTINCT_PROVIDER_BARS = f"""
    SELECT DISTINCT ticker, timestamp, open, close, coalesce(trunc(volume), 0) AS volume
    FROM ({DELIVERED_BARS})"""

_VALID_STAGED = f"""
    SELECT *, count(*) OVER (PARTITION BY ticker) AS rows_seen
    FROM ({STAGED_WITH_VALID_KEYS}) WHERE timestamp <= loaded_at"""

TICKER_FRESHNESS = f"""
    SELECT ticker, rows_seen, date AS last_day, close AS last_close, load_id,
        ({YESTERDAY} - date)::INT AS days_behind
    FROM ({deduplicate_daily_bars(_VALID_STAGED, "load_id")})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

DAILY_WIN_RATE = (
    f"SELECT date, {WIN_RATE_AGGREGATES} FROM ({DEDUPED_STAGED}) GROUP BY date"
)

LATEST_FEATURES = f"""
    SELECT ticker, timestamp, daily_return, {FEATURE_COLUMNS}, {IS_SCORABLE} AS scorable
    FROM ({build_features_query(BARS_AFTER_UPSERT)})
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker)"""

RUN_ACCURACY = f"""
    SELECT model_name, load_date, count(*) AS n_predictions, count(next_return) AS n_judged,
        count(*) FILTER (prediction = {NEXT_DAY_TARGET}) AS n_right,
        n_right / nullif(n_judged, 0) AS accuracy
    FROM (SELECT DISTINCT * FROM ({PREDICTION_LOG}) WHERE prediction IN (0, 1))
    LEFT JOIN ({BARS_WITH_FEATURES}) USING (ticker, timestamp) GROUP BY 1, 2"""
