"""Schemas of the input tables, as Spark DDL, and the column groups shared across the library."""

BAR_VALUES = ("open", "close", "volume")
BAR_KEY = ("ticker", "timestamp")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)

BARS = "ticker string, timestamp timestamp, open double, close double, volume double"
STAGED_BARS = f"load_id bigint, loaded_at timestamp, {BARS}"
LANDED_FILES = "file_id bigint, landed_at timestamp, content string"
BULK_FILES = "file_id bigint, landed_at timestamp, table_name string, content string"
ANALYST_UPLOADS = "upload_id bigint, uploaded_at timestamp, content string"
INGEST_REQUESTS = (
    "request_id bigint, ticker string, start_date date, end_date date, "
    "backfill_days string, backfill_done boolean"
)
PREDICTION_LOG = (
    "ticker string, timestamp timestamp, model_name string, "
    "prediction int, probability double, load_date date"
)
MARKET_HOLIDAYS = "holiday_date date, holiday_name string"

# The four bar field names vary by provider, so the results schema is a template.
PROVIDER_BAR_FIELDS = ("timestamp", *BAR_VALUES)
PROVIDER_RESULTS = (
    "array<struct<`{}`: bigint, `{}`: double, `{}`: double, `{}`: double>>"
)
RESPONSE_HEADER = "response_id bigint, ticker string, fetched_at timestamp"
PROVIDER_RESPONSES = (
    f"{RESPONSE_HEADER}, results {PROVIDER_RESULTS.format(*PROVIDER_BAR_FIELDS)}"
)
