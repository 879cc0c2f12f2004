"""Schemas and partitioning of the tables maintained by batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barsmith import schemas
from barsmith.sources.tables import Table


@dataclass(frozen=True)
class TableLayout:
    schema: str
    time_column: str | None = None

    def open(self, spark: SparkSession, name: str, period: str = "month") -> Table:
        """Open the named table for writing, creating it and its namespace if needed."""
        return Table(spark, name, self.schema, self.time_column, period)

    def beside(self, table: Table, suffix: str) -> Table:
        """Open the auxiliary table ``<table>_<suffix>``, which a job uses to maintain ``table``."""
        return self.open(table.spark, f"{table.name}_{suffix}", table.period)


_FEATURE_FIELDS = (
    "return_lag1 double, volatility_5d double, volatility_20d double, momentum_5d double, "
    "price_above_ma20 int, ma5_ma20_diff double, volume_ratio_20 double, "
    "volume_change_1d double, weekday int, day_of_month int"
)
_SCORE_FIELDS = "prediction int, probability double"
_PREDICTION_FIELDS = (
    f"timestamp timestamp, ticker string, {_SCORE_FIELDS}, actual_return double"
)

# Lineage of a streamed bar: its source file or load, and its original timestamp.
_DELIVERY_FIELDS = "delivery_id bigint, quoted_at timestamp"

BARS = TableLayout(schemas.BARS, "timestamp")
DELIVERED_BARS = TableLayout(f"{schemas.BARS}, {_DELIVERY_FIELDS}", "timestamp")
BACKFILL_FLAGS = TableLayout(
    "request_id bigint, ticker string, start_date date, end_date date, backfill_done boolean"
)
RUN_LOG = TableLayout(
    "run_date date, backfill_requests bigint, daily_requests bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_total bigint"
)

FEATURES = TableLayout(
    f"{schemas.BARS}, daily_return double, ma5 double, ma20 double, {_FEATURE_FIELDS}, target int",
    "timestamp",
)
LATEST_FEATURES = TableLayout(
    f"ticker string, timestamp timestamp, daily_return double, {_FEATURE_FIELDS}, scorable boolean"
)
BAR_INDEX = TableLayout(
    "ticker string, block int, first_day date, n_complete bigint", "first_day"
)

PREDICTIONS = TableLayout(f"{_PREDICTION_FIELDS}, load_date date")
TICKER_PREDICTIONS = TableLayout(
    f"{_PREDICTION_FIELDS}, load_date date, is_new boolean"
)
ANALYSIS_PREDICTIONS = TableLayout(
    f"{_PREDICTION_FIELDS}, actual_target int, load_date date"
)
LOGISTIC_PREDICTIONS = TableLayout(
    f"{schemas.BARS}, change double, {_SCORE_FIELDS}, load_date date"
)
LOGISTIC_SCORES = TableLayout(
    f"{schemas.BARS}, {_DELIVERY_FIELDS}, change double, {_SCORE_FIELDS}", "timestamp"
)
DISTINCT_PREDICTIONS = TableLayout(schemas.PREDICTION_LOG, "load_date")
OUTCOMES = TableLayout("ticker string, timestamp timestamp, actual int", "timestamp")

TICKER_FRESHNESS = TableLayout(
    "ticker string, rows_seen bigint, last_day date, last_close double, load_id bigint, "
    "days_behind int"
)
DAILY_WIN_RATE = TableLayout("date date, wins bigint, losses bigint, win_rate double")
RUN_ACCURACY = TableLayout(
    "model_name string, load_date date, n_predictions bigint, n_judged bigint, n_right bigint, "
    "accuracy double"
)
