"""Spark session setup and checkpointing of intermediate results to survive executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's size estimate for a source without statistics.
UNKNOWN_SIZE = 2**63 - 1

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Per session: the number of active ``shuffles_released`` contexts and the setting to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("barsmith")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return posixpath.join(get_shared_folder(spark), f"{prefix}_{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so downstream steps do not recompute them."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed = rows.checkpoint()
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.computeStats().sizeInBytes() <= UNKNOWN_SIZE:
        return checkpointed
    # Drop the checkpoint's inherited size estimate, which iterative joins would keep squaring.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    rows, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return rows, metrics["n_rows"]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    A chain of ``materialize`` steps then only needs enough disk space for its largest step.
    This applies to DataFrames created inside the context.
    Contexts may overlap, for example across threads; the last to exit restores the setting.
    """
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, _ = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that become available once the rows have been written.

    Do not shuffle before writing: retried tasks are counted once only in a job's final stage.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as fitted parameters, inlined in the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = 4
) -> list:
    """Map ``func`` over ``items`` in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
