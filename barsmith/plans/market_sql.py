"""Expected results of the ``market`` queries, as DuckDB SQL."""

from barsmith.plans.shared_sql import BARS, BARS_WITH_FEATURES, WIN_RATE_AGGREGATES

WIN_RATE = f"""
    SELECT 'ticker' AS scope, ticker, {WIN_RATE_AGGREGATES} FROM ({BARS}) GROUP BY ticker
    UNION ALL
    SELECT 'all', '', {WIN_RATE_AGGREGATES} FROM ({BARS})"""

QUALITY_REPORT = f"""
    SELECT ticker, count(*) AS n_bars, count(*) - count(open) AS missing_open,
        count(*) - count(close) AS missing_close, count(*) - count(volume) AS missing_volume,
        count(*) FILTER (open <= 0 OR close <= 0) AS bad_price,
        count(*) FILTER (volume = 0) AS zero_volume,
        count(*) FILTER (timestamp <> timestamp::DATE) AS off_midnight,
        max(abs(daily_return)) AS max_abs_return
    FROM ({BARS_WITH_FEATURES}) GROUP BY ticker"""

TOP_MOVERS = f"""
    SELECT timestamp::DATE AS date, if(daily_return > 0, 'up', 'down') AS side,
        row_number() OVER (
            PARTITION BY date, side
            ORDER BY abs(daily_return) DESC, ticker, timestamp)::INT AS place,
        ticker, daily_return
    FROM ({BARS_WITH_FEATURES}) WHERE daily_return <> 0 QUALIFY place <= 10"""

BREADTH = f"""
    SELECT *, sum(n_up - n_down) OVER (ORDER BY date)::BIGINT AS advance_decline
    FROM (
        SELECT timestamp::DATE AS date, count(*) AS n_bars,
            count(*) FILTER (daily_return > 0) AS n_up,
            count(*) FILTER (daily_return < 0) AS n_down,
            count(*) FILTER (daily_return = 0) AS n_flat, avg(daily_return) AS mean_return,
            sum(price_above_ma20)::BIGINT AS n_above_ma20
        FROM ({BARS_WITH_FEATURES}) GROUP BY 1)"""

MA_CROSSOVERS = f"""
    SELECT ticker, timestamp, if(ma5 > ma20, 'up', 'down') AS direction, close, ma5, ma20
    FROM ({BARS_WITH_FEATURES}) WHERE abs(ma5 - ma20) > 1e-9
    QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY timestamp)"""
