"""DuckDB reference SQL for the queries in ``evaluation``."""

from barsmith.plans.shared_sql import (
    BARS_WITH_FEATURES,
    NEXT_DAY_TARGET,
    IS_SCORABLE,
    TODAY,
    to_naive_utc,
)

PREDICTION_LOG = (
    f"SELECT * REPLACE ({to_naive_utc('timestamp')} AS timestamp) FROM prediction_log"
)

CURRENT_PREDICTIONS = f"""
    SELECT model_name, ticker, timestamp, prediction, probability, load_date,
        count(DISTINCT load_date) OVER bar AS n_runs,
        count(DISTINCT prediction) OVER bar = 2 AS flipped
    FROM ({PREDICTION_LOG}) WHERE prediction IN (0, 1) AND probability BETWEEN 0 AND 1
    WINDOW bar AS (PARTITION BY model_name, ticker, timestamp)
    QUALIFY row_number() OVER (
        bar ORDER BY load_date DESC, probability DESC, prediction DESC) = 1"""

TOP_PREDICTIONS = f"""
    SELECT model_name, timestamp::DATE AS date,
        row_number() OVER (
            PARTITION BY model_name, date
            ORDER BY probability DESC, ticker, timestamp)::INT AS place,
        ticker, probability
    FROM ({CURRENT_PREDICTIONS}) WHERE prediction = 1 QUALIFY place <= 10"""

PREDICTION_OUTCOMES = f"""
    SELECT model_name, ticker, timestamp, prediction, probability, daily_return AS actual_return,
        next_return, {NEXT_DAY_TARGET} AS outcome, prediction = outcome AS is_right
    FROM ({CURRENT_PREDICTIONS}) LEFT JOIN ({BARS_WITH_FEATURES}) USING (ticker, timestamp)"""

LABELLED_PREDICTIONS = (
    f"SELECT * FROM ({PREDICTION_OUTCOMES}) WHERE outcome IS NOT NULL"
)

PUBLISHED_PREDICTIONS = f"""
    SELECT timestamp, ticker, prediction, probability, actual_return, model_name,
        {TODAY} AS load_date
    FROM ({PREDICTION_OUTCOMES})"""

PREDICTION_SUMMARY = f"""
    SELECT model_name, count(*) AS total_predictions,
        sum(prediction)::BIGINT AS positive_predictions,
        avg(prediction) AS positive_rate, count(outcome) AS n_judged,
        avg(is_right::INT) AS accuracy,
        avg(outcome) AS always_up_accuracy
    FROM ({PREDICTION_OUTCOMES}) GROUP BY model_name"""

RETURN_BY_DAY_OF_MONTH = f"""
    SELECT day_of_month, count(*) AS n_bars, avg(daily_return) AS avg_return
    FROM ({BARS_WITH_FEATURES}) SEMI JOIN ({PREDICTION_LOG}) USING (ticker, timestamp)
    WHERE daily_return IS NOT NULL GROUP BY day_of_month"""

UNSCORED_BARS = f"""
    WITH logged AS ({PREDICTION_LOG})
    SELECT ticker, timestamp,
        CASE timestamp > (SELECT max(timestamp) FROM logged WHERE logged.ticker = bar.ticker)
            WHEN true THEN 'after_last_run' WHEN false THEN 'skipped'
                ELSE 'never_scored' END AS reason
    FROM (
        SELECT ticker, timestamp FROM ({BARS_WITH_FEATURES}) WHERE {IS_SCORABLE}
        EXCEPT SELECT ticker, timestamp FROM logged) bar"""

ACCURACY = f"""
    SELECT model_name, count(*) AS n_judged, count(*) FILTER (is_right) AS n_right,
        n_right / n_judged AS accuracy
    FROM ({LABELLED_PREDICTIONS}) GROUP BY model_name"""

ROLLING_ACCURACY = f"""
    WITH days AS (
        SELECT model_name, timestamp::DATE AS date, count(*) AS n,
            count(*) FILTER (is_right) AS hits
        FROM ({LABELLED_PREDICTIONS}) GROUP BY 1, 2)
    SELECT d.model_name, d.date, d.n AS n_rows, d.hits / d.n AS accuracy,
        sum(e.n)::BIGINT AS n_rows_30d, sum(e.hits) / sum(e.n) AS accuracy_30d
    FROM days d JOIN days e ON d.model_name = e.model_name AND e.date BETWEEN d.date - 29 AND d.date
    GROUP BY ALL"""

ROC_AUC = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
        FROM ({LABELLED_PREDICTIONS}))
    SELECT model_name, count(*) FILTER (outcome = 1) AS n_up,
        count(*) FILTER (outcome = 0) AS n_down,
        (sum(mid_rank * outcome) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc
    FROM ranked GROUP BY model_name"""

ROC_CURVE = f"""
    SELECT DISTINCT model_name, probability AS threshold,
        sum(outcome) OVER caught::BIGINT AS true_positives,
        sum(1 - outcome) OVER caught::BIGINT AS false_positives,
        true_positives / nullif(sum(outcome) OVER model, 0) AS tpr,
        false_positives / nullif(sum(1 - outcome) OVER model, 0) AS fpr,
        avg(outcome) OVER caught AS "precision"
    FROM ({LABELLED_PREDICTIONS})
    WINDOW model AS (PARTITION BY model_name),
        caught AS (PARTITION BY model_name ORDER BY probability DESC)"""

CONFUSION_MATRIX = f"""
    SELECT model_name, actual, predicted,
        count(*) FILTER (outcome = actual AND prediction = predicted) AS n_rows
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
        FROM ({LABELLED_PREDICTIONS}))
    GROUP BY 1, 2, 3"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class, count(*) FILTER (is_right AND outcome = class) AS hits,
            count(*) FILTER (outcome = class) AS n,
            coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
            coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_PREDICTIONS})) GROUP BY 1, 2)
    SELECT model_name, class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1, n AS support
    FROM classes
    UNION ALL
    SELECT model_name, 'accuracy', sum(hits) / sum(n) AS a, a, a, sum(n)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg',
        sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
        sum(n)::BIGINT
    FROM classes GROUP BY model_name"""

CALIBRATION = f"""
    SELECT model_name, least(floor(10 * probability), 9)::INT AS bucket, count(*) AS n_rows,
        avg(probability) AS mean_probability, avg(outcome) AS up_rate,
        avg((probability - outcome) ** 2) AS brier
    FROM ({LABELLED_PREDICTIONS}) GROUP BY 1, 2"""

SIGNAL_RETURNS = f"""
    SELECT *, sum(picked_return - all_return) OVER (PARTITION BY model_name ORDER BY date)
        AS cumulative_excess
    FROM (
        SELECT model_name, timestamp::DATE AS date, count(*) AS n_scored,
            sum(prediction)::BIGINT AS n_picked,
            coalesce(avg(next_return) FILTER (prediction = 1), 0) AS picked_return,
            avg(next_return) AS all_return
        FROM ({LABELLED_PREDICTIONS}) GROUP BY 1, 2)"""

MODEL_COMPARISON = f"""
    WITH judged AS ({LABELLED_PREDICTIONS})
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_common,
        count(*) FILTER (a.is_right AND b.is_right) AS both_right,
        count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
        count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
        count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
        avg(abs(a.probability - b.probability)) AS mean_probability_gap
    FROM judged a JOIN judged b USING (ticker, timestamp)
    WHERE a.model_name < b.model_name GROUP BY 1, 2"""

STRATEGY_BACKTEST = f"""
    WITH replayed AS (
            SELECT *, product(1 + prediction * next_return) OVER account AS capital,
                prediction > lag(prediction, 1, 0) OVER account AS enters
            FROM ({LABELLED_PREDICTIONS}) WHERE next_return > -1
            WINDOW account AS (PARTITION BY model_name, ticker ORDER BY timestamp)),
        peaks AS (
            SELECT *, greatest(1, max(capital) OVER (
                PARTITION BY model_name, ticker ORDER BY timestamp)) AS peak
            FROM replayed)
    SELECT model_name, ticker, count(*) AS n_bars, count(*) FILTER (prediction = 1) AS n_held,
        count(*) FILTER (enters) AS n_trades, arg_max(capital, timestamp) - 1 AS strategy_return,
        product(1 + next_return) - 1 AS hold_return, max(1 - capital / peak) AS max_drawdown
    FROM peaks GROUP BY model_name, ticker"""
