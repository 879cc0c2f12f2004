"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.llm.shipping import ship_package

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 2**20
CHUNK_BYTES = 2 * 2**20
ROWS_PER_BATCH = 256
MAX_DOC_ID = 2**63 - 1

# Composite key that identifies and orders documents; see ``document_key``.
KEY = ["doc", "variant"]


def document_key() -> list[Column]:
    """Return the expressions for a document's ``KEY`` columns.

    Documents are ordered by ``doc_id`` (nulls last), then by a hash of their text. Rows with the
    same id and hash are treated as the same document.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    ]


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``columns`` to avoid name collisions."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``new_cols``, replacing fields with the same name."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    projected_df = rows.select(
        "row", *[column.alias(name) for name, column in new_cols.items()]
    )
    return projected_df.select(
        *[col("row")[name].alias(name) for name in fields], *new_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it inside a lambda.

    A named column is not enough, because predicate pushdown inlines its expression at every use.
    """
    return transform(array(value), body)[0]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each holding about ``chunk_bytes`` of ``text``.

    ``func`` must return one array for each column of ``schema``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.record_batch(list(func(chunk)), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Map each partition's row iterator to tuples matching ``schema``, using Arrow for transfer."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for result_batch in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(result_batch, struct_type))

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def annotate(
    rows: DataFrame,
    func: Callable[..., Sequence],
    added_schema: str,
    input_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``added_schema``, computed per chunk from ``text`` and ``input_cols``."""
    return annotate_packed(
        pack_rows(rows, *input_cols), func, added_schema, chunk_bytes
    )


def annotate_packed(
    rows: DataFrame,
    func: Callable[..., Sequence],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``annotate``, but for ``pack_rows`` output. The columns after ``row`` are the inputs."""
    fields = StructType.fromDDL(added_schema).fields
    annotated_df = map_chunks(
        rows,
        lambda chunk: [chunk["row"], *func(_get_texts(chunk), *chunk.columns[1:])],
        StructType([rows.schema["row"], *fields]),
        chunk_bytes,
    )
    return unpack_rows(
        annotated_df, **{field.name: col(field.name) for field in fields}
    )


def iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each exceeding ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(_get_texts(batch)).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in slice_by_size(sizes, chunk_bytes))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total sizes each exceed ``limit`` by at most one item."""
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[
        1
    ].tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def batched(items: Iterator, size: int) -> Iterator[list]:
    """Yield lists of ``size`` consecutive items; the last may be shorter."""
    while batch := list(islice(items, size)):
        yield batch


def _get_texts(batch: pa.RecordBatch) -> pa.Array:
    return batch["row"].field("text") if "row" in batch.column_names else batch["text"]
