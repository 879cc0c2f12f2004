"""An isolated scratch workspace for running a single query's job."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.skew import estimate_input_bytes
from barsmith.session import new_scratch_path
from barsmith.sources.layouts import TableLayout
from barsmith.sources.tables import Table, create_namespace, choose_partition_period
from barsmith.streaming.runner import StreamRunner

# Default logical run date for queries.
RUN_DATE = date(2025, 7, 1)


class Workspace:
    """A unique folder under the shared checkpoint folder, with a namespace of the same name."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.folder = new_scratch_path(spark, prefix)
        self.namespace = posixpath.basename(self.folder)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def table(
        self, name: str, layout: TableLayout, sized_like: DataFrame | None = None
    ) -> Table:
        """Create an empty table, partitioned for the estimated input size of ``sized_like``."""
        create_namespace(self.spark, self.namespace, self.path("tables"))
        size_bytes = 0 if sized_like is None else estimate_input_bytes(sized_like)
        return layout.open(
            self.spark, f"{self.namespace}.{name}", choose_partition_period(size_bytes)
        )

    def seeded_table(self, name: str, layout: TableLayout, seed_df: DataFrame) -> Table:
        """Create a table seeded with a copy of ``seed_df``."""
        table = self.table(name, layout, sized_like=seed_df)
        table.seed(seed_df)
        return table

    def runner(self) -> StreamRunner:
        """Return a stream runner that processes all available input and then stops."""
        return StreamRunner(self.path("stream"))
