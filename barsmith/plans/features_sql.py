"""DuckDB reference SQL for the queries in ``features``."""

from barsmith.plans.shared_sql import (
    BARS,
    BARS_WITH_FEATURES,
    FEATURE_COLUMNS,
    NEXT_DAY_TARGET,
    SAME_DAY_TARGET,
    IS_SCORABLE,
    build_features_query,
    finite_or_null,
)
from barsmith.plans.staging_sql import BARS_AFTER_UPSERT


def _feature_table(bars_sql: str) -> str:
    return f"""
        SELECT ticker, timestamp, open, close, volume, daily_return, ma5, ma20, {FEATURE_COLUMNS},
            {NEXT_DAY_TARGET} AS target
        FROM ({build_features_query(bars_sql)}) WHERE {IS_SCORABLE}"""


FEATURE_TABLE = _feature_table(BARS)

REFRESHED_FEATURE_TABLE = _feature_table(BARS_AFTER_UPSERT)

LABELLED_FEATURE_ROWS = f"SELECT * FROM ({FEATURE_TABLE}) WHERE target IS NOT NULL"

ANALYSIS_FEATURE_TABLE = f"""
    SELECT ticker, timestamp, open, close, volume, daily_return, ma5, ma20, volume_ma20, {FEATURE_COLUMNS},
        {SAME_DAY_TARGET} AS target
    FROM ({BARS_WITH_FEATURES})"""

COMPLETE_ANALYSIS_ROWS = f"""
    SELECT * FROM ({ANALYSIS_FEATURE_TABLE}) WHERE list_count([daily_return, {FEATURE_COLUMNS}]) = 11"""

FEATURE_VECTORS = f"""
    SELECT ticker, timestamp, [{FEATURE_COLUMNS}]::DOUBLE[] AS features, target FROM ({FEATURE_TABLE})"""

TRAINING_READINESS = f"""
    SELECT ticker, count(*) AS n_bars, count(*) FILTER ({IS_SCORABLE}) AS scorable_rows,
        count(next_return) FILTER ({IS_SCORABLE}) AS training_rows, training_rows >= 100 AS trainable
    FROM ({BARS_WITH_FEATURES}) GROUP BY ticker"""

CLASS_COUNTS = (
    f"SELECT target, count(*) AS n_rows FROM ({LABELLED_FEATURE_ROWS}) GROUP BY target"
)

BALANCED_WEIGHTS = f"""
    SELECT *, n_rows / sum(n_rows) OVER () AS share,
        sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
    FROM ({CLASS_COUNTS})"""

FEATURE_VALUES = f"""
    SELECT timestamp, target, feature, value
    FROM ({FEATURE_TABLE}) UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS}))"""

FEATURE_DRIFT = f"""
    WITH long AS ({FEATURE_VALUES}),
    baseline AS (
        SELECT feature, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_std
        FROM long WHERE timestamp < DATE '2025-01-01' GROUP BY feature),
    months AS (
        SELECT date_trunc('month', timestamp)::DATE AS month_start, feature, count(*) AS n_rows,
            avg(value) AS month_mean, stddev_samp(value) AS month_std
        FROM long WHERE timestamp >= DATE '2025-01-01' GROUP BY 1, 2)
    SELECT months.*, baseline_mean, baseline_std,
        (month_mean - baseline_mean) / nullif(baseline_std, 0) AS shift
    FROM months LEFT JOIN baseline USING (feature)"""

FEATURE_TARGET_PROFILE = f"""
    SELECT feature, count(*) FILTER (target = 1) AS n_up, count(*) FILTER (target = 0) AS n_down,
        avg(value) FILTER (target = 1) AS mean_up, avg(value) FILTER (target = 0) AS mean_down,
        {finite_or_null("corr(value, target)")} AS correlation
    FROM (SELECT unnest(regexp_extract_all('{FEATURE_COLUMNS}', '[a-z0-9_]+')) AS feature)
    LEFT JOIN ({FEATURE_VALUES}) USING (feature) GROUP BY feature"""
