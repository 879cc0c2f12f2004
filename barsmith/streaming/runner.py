"""Run Structured Streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with a given checkpoint location and trigger.

    By default it processes all available data and stops; the next run resumes from ``checkpoint``.
    If ``every`` is set, such as "5 minutes", it keeps running with that trigger interval.
    """

    checkpoint: str
    every: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
