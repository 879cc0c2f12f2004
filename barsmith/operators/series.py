"""Skew-aware window computations over series of any length.

Spark sorts each window partition in a single task. ``Series`` uses a regular window for series that
fit in one task, and splits longer ones into chunks that are processed in parallel. Each chunk
includes just enough overlap and carried-over state to produce identical results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    when,
)

from barsmith.functions.numbers import integer_divide
from barsmith.operators.skew import (
    GroupsBySize,
    rows_per_task,
    shuffle_partitions,
    split_skewed_groups,
)
from barsmith.session import create_literal_df, materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
ROW_ID_BITS = 33

# Spark pads part file numbers to five digits, so file names sort correctly up to this limit.
MAX_SORTED_PARTITIONS = 100_000

# Well below a task's capacity, so that hash partitioning the chunks balances the load across tasks.
MAX_CHUNK_ROWS = 32_768


def running_total(value: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum over the window, up to and including the current row."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally and add consecutive 1-based row numbers, preserving partition order.

    Rows are numbered within each range partition. Only per-partition counts are collected, and the
    resulting offsets are broadcast.
    """
    if shuffle_partitions(df.sparkSession) <= MAX_SORTED_PARTITIONS:
        sorted_df = df.orderBy(*order_by)
    else:
        sorted_df = df.repartitionByRange(MAX_SORTED_PARTITIONS, *order_by)
        sorted_df = sorted_df.sortWithinPartitions(*order_by)
    sorted_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    sorted_df = sorted_df.withColumn("_part", shiftright("_id", ROW_ID_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_part").count().collect()))
    partition_starts = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1)
    )
    offsets = create_literal_df(
        df.sparkSession, partition_starts, "_part bigint, _first bigint"
    )
    row_number = col("_first") + col("_id").bitwiseAND(2**ROW_ID_BITS - 1)
    return sorted_df.join(broadcast(offsets), "_part").select(
        *df.columns, row_number.alias(output_col)
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped into series by ``keys``. ``order`` must be unique within each series."""

    groups: GroupsBySize
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Series":
        return cls(split_skewed_groups(df, keys), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.groups.united()

    def where(self, condition: Column) -> "Series":
        return replace(
            self, groups=self.groups.transform(lambda df: df.where(condition))
        )

    def derive(
        self,
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        *,
        before: int = 0,
        after: int = 0,
        filled: Sequence[str] = (),
        summed: Sequence[str] = (),
    ) -> "Series":
        """Add the columns computed by ``window_fn(df, window)`` within each series.

        ``window_fn`` must preserve all input rows and columns, and may depend only on:

        - ``before`` preceding and ``after`` following rows;
        - the last non-null value of the ``filled`` columns (an unbounded forward fill);
        - the running total of the ``summed`` columns.
        """
        regular, skewed = self.groups
        regular = window_fn(
            regular, Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        if skewed is None:
            return replace(self, groups=GroupsBySize(regular, None))

        # Assign each row to its own chunk and replicate it to any chunk whose frames include it.
        chunk_size = min(rows_per_task(skewed.sparkSession), MAX_CHUNK_ROWS)
        numbered = add_row_numbers(skewed, [*self.keys, *self.order], "_position")
        position = col("_position")
        first = integer_divide(position - after, chunk_size)
        last = integer_divide(position + before, chunk_size)
        chunks = numbered.withColumn("_chunk", explode(sequence(first, last)))
        if filled or summed:
            earlier_rows = numbered.withColumn("_chunk", last + 1)
            summaries = _summarize_earlier_rows(earlier_rows, self.keys, filled, summed)
            chunks = chunks.unionByName(summaries, allowMissingColumns=True)

        chunk_window = Window.partitionBy(*self.keys, "_chunk").orderBy(
            position.asc_nulls_first()
        )
        result = window_fn(chunks, chunk_window).where(
            integer_divide(position, chunk_size) == col("_chunk")
        )
        return replace(
            self, groups=GroupsBySize(regular, result.drop("_position", "_chunk"))
        )


def _summarize_earlier_rows(
    df: DataFrame, keys: Sequence[str], filled: Sequence[str], summed: Sequence[str]
) -> DataFrame:
    """Return one row per chunk summarizing all rows that precede the chunk's overlap.

    In the input, ``_chunk`` is the first chunk that no longer contains a copy of the row.
    """

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("_position")))

    chunk_aggregates = df.groupBy(*keys, "_chunk").agg(
        *[last_non_null(name).alias(name) for name in filled],
        *[F.sum(name).alias(name) for name in summed],
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_chunk")
    return chunk_aggregates.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(cumulative_window)
            for name in filled
        }
        | {name: running_total(name, cumulative_window) for name in summed}
    )
