"""Joins and per-group top-k selection that stay parallel under data skew.

Three session settings control which plan is used. None of them affects the results.

``spark.barsmith.rowsPerTask``
    Maximum number of rows from one group that a single task should process.
``spark.barsmith.smallInputBytes``
    Inputs up to this size fit in roughly one task, so skew detection is skipped.
``spark.barsmith.broadcastBytes``
    Broadcast threshold for join sides measured by ``materialize_join_side``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from barsmith.session import (
    UNKNOWN_SIZE,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ROWS_PER_TASK_SETTING = "spark.barsmith.rowsPerTask"
SMALL_INPUT_SETTING = "spark.barsmith.smallInputBytes"
BROADCAST_SETTING = "spark.barsmith.broadcastBytes"
DEFAULT_ROWS_PER_TASK = 250_000
DEFAULT_SMALL_INPUT_BYTES = 4 * 2**20
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Expected sample count for a group at the skew threshold; estimates its size to within about 5%.
SAMPLES_PER_SKEWED_GROUP = 400

BYTES_PER_FIELD = 8
RANKING_SALT_BUCKETS = 1024
MAX_TASKS_PER_CORE = 64
PARTITIONS_PER_FILE = 25


class GroupsBySize(NamedTuple):
    """Rows of groups that fit in one task (``light``) and of any skewed groups (``heavy``).

    ``heavy`` is None if no group is skewed.
    """

    light: DataFrame
    heavy: DataFrame | None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "GroupsBySize":
        """Apply a filter or a projection to both parts."""
        return GroupsBySize(
            func(self.light), None if self.heavy is None else func(self.heavy)
        )

    def united(self) -> DataFrame:
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)


class JoinSide(NamedTuple):
    """A materialized join input whose size is measured rather than estimated."""

    rows: DataFrame
    n_rows: int
    can_broadcast: bool

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a join hint based on its measured size instead of Spark's estimate."""
        return self.rows.hint("broadcast" if self.can_broadcast else "merge")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Choose a partition count for compute-intensive work that Spark would over-coalesce.

    Size estimates can be far too high, so the count is capped based on cluster size and settings.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= UNKNOWN_SIZE:
        return max(cores, shuffle_partitions(spark))
    max_tasks = max(cores * MAX_TASKS_PER_CORE, shuffle_partitions(spark))
    return min(max(cores, input_bytes // bytes_per_task), max_tasks)


def reduce_output_partitions(df: DataFrame) -> DataFrame:
    """Repartition a result that is much smaller than the tables that shuffles are sized for.

    This avoids writing a small file for each of a large number of shuffle partitions.
    """
    n_files = shuffle_partitions(df.sparkSession) // PARTITIONS_PER_FILE
    should_repartition = n_files > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_files) if should_repartition else df


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is too small for skew to matter."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) <= int(threshold)


def size_in_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression for the in-memory size of ``df``.

    Columns must be scalars or arrays of fixed-width elements.
    """
    size = count("*") * (BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += coalesce(F.sum(octet_length(field.name)), lit(0))
        elif isinstance(field.dataType, ArrayType):
            element = field.dataType.elementType
            width = BYTES_PER_FIELD * (
                len(element) + 2 if isinstance(element, StructType) else 1
            )
            size += coalesce(F.sum(array_size(field.name)), lit(0)) * width
    return size


def fits_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    """Return whether a size measured by ``size_in_bytes`` is within the broadcast threshold."""
    return measured_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def materialize_join_side(df: DataFrame) -> JoinSide:
    """Materialize one side of a join, measuring in the same pass whether it can be broadcast."""
    df, metrics = materialize_with_metrics(
        reduce_output_partitions(df), n_rows=count("*"), size=size_in_bytes(df)
    )
    return JoinSide(
        df, metrics["n_rows"], fits_broadcast(df.sparkSession, metrics["size"])
    )


def materialize_shuffle_side(df: DataFrame) -> JoinSide:
    """Materialize a join side that scales with the data and is therefore always shuffled."""
    return JoinSide(
        *materialize_with_count(reduce_output_partitions(df)), can_broadcast=False
    )


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is so small that recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df)


def split_skewed_groups(df: DataFrame, keys: Sequence[str]) -> GroupsBySize:
    """Split out the groups that are too large for one task. Each row is in exactly one part.

    Group sizes are estimated from a small sample of the key columns. Misclassifying a group only
    affects performance, since both plans produce the same result.
    """
    if is_small_input(df):
        return GroupsBySize(df, None)
    all_skewed = GroupsBySize(df.limit(0), df)
    if not keys:
        is_oversized = df.count() > rows_per_task(df.sparkSession)
        return all_skewed if is_oversized else GroupsBySize(df, None)

    skewed_keys = _find_skewed_keys(df, keys)
    if not skewed_keys.n_rows:
        return GroupsBySize(df, None)
    if not skewed_keys.can_broadcast:
        return all_skewed
    return GroupsBySize(
        lookup_join(df, skewed_keys, keys, "left_anti").select(df.columns),
        lookup_join(df, skewed_keys, keys, "left_semi").select(df.columns),
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | JoinSide,
    keys: Sequence[str],
    how: str = "left",
    count_col: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key (inner, left, semi or anti).

    The lookup table is broadcast if its measured size allows, and shuffled otherwise. Only keys
    with too many rows in ``df`` for one task are salted, in proportion to their row counts. Counts
    are estimated from a sample, unless ``lookup`` provides them in ``count_col``.
    """
    keys = list(keys)
    lookup_side = (
        lookup if isinstance(lookup, JoinSide) else materialize_join_side(lookup)
    )
    if how == "left_anti" and not lookup_side.n_rows:
        return df
    if lookup_side.can_broadcast or is_small_input(df):
        return df.join(lookup_side.hinted, keys, how)
    if count_col:
        oversized_keys = _filter_oversized_keys(lookup_side.rows, keys, count_col)
        skewed_keys = (
            None if oversized_keys.isEmpty() else materialize_join_side(oversized_keys)
        )
    else:
        skewed_keys = _find_skewed_keys(df, keys)
    if skewed_keys is None or not skewed_keys.n_rows:
        return df.join(lookup_side.hinted, keys, how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(skewed_keys.hinted, keys, "left")
            .withColumn("_salt", salt)
            .drop("_tasks")
        )

    n_salts = coalesce("_tasks", lit(1))
    replicated_lookup = add_salt(
        lookup_side.rows, explode(sequence(lit(0), n_salts - 1))
    ).hint("merge")
    salted = add_salt(
        df.withColumn("_salt", spark_partition_id()), col("_salt") % n_salts
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each input
    partition to ``k`` rows per group before the shuffle. Above that, see ``salted_top_per_group``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= k)


def salted_top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Run ``top_per_group`` for a large ``k``, first reducing skewed groups per salt bucket."""
    regular, skewed = split_skewed_groups(df, keys)
    if skewed is not None:
        salted = skewed.withColumn("_salt", spark_partition_id() % RANKING_SALT_BUCKETS)
        candidates = top_per_group(
            salted, [*keys, "_salt"], order_by, k, rank_col
        ).drop("_salt", rank_col)
        df = regular.unionByName(candidates)
    return top_per_group(df, keys, order_by, k, rank_col)


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> JoinSide:
    fraction = min(1.0, SAMPLES_PER_SKEWED_GROUP / rows_per_task(df.sparkSession))
    sampled = df.select(*keys).sample(fraction=fraction, seed=0)
    sizes = sampled.groupBy(*keys).agg((count("*") / fraction).alias("_size"))
    return materialize_join_side(_filter_oversized_keys(sizes, keys, "_size"))


def _filter_oversized_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return keys with too many rows for one task, with the required task count in ``_tasks``."""
    n_tasks = ceil(col(count_col) / rows_per_task(key_counts.sparkSession)).cast("int")
    return key_counts.where(n_tasks > 1).select(*keys, n_tasks.alias("_tasks"))
