"""Export bars as CSV for consumers outside Spark."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from barsmith.functions.dates import iso_text
from barsmith.operators import daysets, provider
from barsmith.operators.requests import explicit_ranges, resolve_ranges
from barsmith.operators.series import add_row_numbers
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from barsmith.session import materialize_with_count
from barsmith.sources.text_formats import write_and_read_back, write_csv

log = logging.getLogger(__name__)


def fetch_to_csv(
    requests: DataFrame, responses: DataFrame, output: str, run_date: date
) -> DataFrame:
    """Write the requested bars to CSV with full timestamps and integer volumes, and return them.

    If no bars are found, nothing is written and any existing output is preserved.
    """
    requested_days = daysets.from_ranges(resolve_ranges(requests, run_date))
    matched_bars = provider.fetch_days(
        provider.normalized_bars(responses), requested_days
    )
    fetched_bars, n_fetched = materialize_with_count(matched_bars.select(*BAR_COLUMNS))
    if not n_fetched:
        log.warning(
            "The provider has no bars for the requested ranges; nothing was written"
        )
        return fetched_bars
    return write_and_read_back(fetched_bars, output)


def fetch_dates_to_csv(
    requests: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Write the bars in explicit date ranges to CSV with dates and raw volumes, and return them."""
    requested_days = daysets.from_ranges(explicit_ranges(requests))
    matched_bars = provider.fetch_days(
        provider.delivered_bars(responses), requested_days
    )
    return write_and_read_back(
        matched_bars.select("ticker", "date", *BAR_VALUES), output
    )


def export_bars(history: DataFrame, output: str) -> DataFrame:
    """Export all bars sorted by ticker and timestamp, and return them with their ``row_no``.

    Tasks write in parallel. Reading the part files in filename order preserves the sort order.
    """
    numbered_bars = add_row_numbers(history.select(*BAR_COLUMNS), BAR_KEY, "row_no")
    export_df = numbered_bars.withColumn(
        "timestamp", iso_text("timestamp", fraction=False)
    )
    write_csv(export_df.select(*BAR_COLUMNS), output)
    return export_df.select("row_no", *BAR_COLUMNS).withColumnRenamed(
        "timestamp", "timestamp_text"
    )
