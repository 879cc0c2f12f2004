"""Load staged rows and landed CSV files into the bar table."""

import logging
from dataclasses import InitVar, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    lower,
    when,
)

from barsmith.operators import bulk, landed
from barsmith.operators.bars import (
    with_midnight_timestamp,
    bar_upsert_key,
    deduplicate_daily_bars,
    has_key,
)
from barsmith.operators.skew import materialize_join_side, lookup_join
from barsmith.session import materialize, run_concurrently
from barsmith.sources.tables import Table
from barsmith.sources.text_formats import read_csv, write_csv

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "replace")
WIDER_TYPES = {"bigint": "double"}
MAX_TABLES_PER_LOAD = 200


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``rows_loaded`` counts rows before deduplication, ``rows_written`` after.

    Upserts also expose the ``written`` rows, so downstream steps do not have to recompute them.
    """

    rows_loaded: int
    rows_rejected: int
    rows_written: int
    rows_total: int
    files_refused: int = 0
    written: InitVar[DataFrame | None] = None

    def __post_init__(self, written: DataFrame | None):
        # Not a dataclass field, so it is excluded from equality, repr and serialization.
        object.__setattr__(self, "written", written)


def upsert_rows(df: DataFrame, bars: Table, *sequence_cols: str) -> LoadReport:
    """Deduplicate by ticker and day, truncate timestamps to midnight and upsert. Idempotent.

    Higher values in ``sequence_cols`` indicate later deliveries. Rows without a ticker or
    timestamp are rejected. If no rows remain, nothing is written.
    """
    rows_loaded, rows_rejected = df.agg(count("*"), count_if(~has_key())).first()
    batch = bars.stage(
        with_midnight_timestamp(deduplicate_daily_bars(df, *sequence_cols))
    )
    rows_written = bars.upsert(batch, bar_upsert_key())
    written = batch.rows.select(bars.columns)
    report = LoadReport(
        rows_loaded, rows_rejected, rows_written, bars.count(), written=written
    )
    return log_load_report(bars, report)


def upsert_staged(staged: DataFrame, bars: Table) -> LoadReport:
    """Upsert staged rows into the bar table, keeping the latest load for each ticker and day."""
    return upsert_rows(staged, bars, "load_id")


def upsert_csv(landed_files: DataFrame, bars: Table, reports: str) -> LoadReport:
    """Upsert landed CSV files, mapping columns by position and rejecting malformed files entirely.

    Writes ``refused_files`` and ``rejected_rows`` (rows with a missing key) to ``reports``.
    """
    lines, files_rejected = stage_files(landed_files, reports)
    report_rejected(lines, reports)
    return replace(upsert_rows(lines, bars, "file_id"), files_refused=files_rejected)


def append_csv(
    landed_files: DataFrame, bars: Table, reports: str, mode: str = "append"
) -> LoadReport:
    """Bulk-load CSV files whose inferred schema is compatible with the table, keeping all rows."""
    lines, files_rejected = stage_files(
        landed_files, reports, landed.find_schema_mismatches(landed_files)
    )
    return replace(bulk_load(lines, bars, mode), files_refused=files_rejected)


def load_csv(
    spark: SparkSession,
    csv: str,
    table: str,
    mode: str = "append",
    quoted_newlines: bool = False,
) -> LoadReport:
    """Bulk-load CSV files of any size and schema into a table, creating it if needed.

    A new table uses the inferred schema. An existing table keeps its schema, and the load fails
    if the files have different columns or incompatible types.
    """
    df = read_csv(spark, csv, quoted_newlines=quoted_newlines)
    int_cols = [name for name, dtype in df.dtypes if dtype == "int"]
    df = df.withColumns({name: df[name].cast("bigint") for name in int_cols})
    target = Table.existing(spark, table) or Table(spark, table, df.schema.toDDL())

    dtypes = dict(target.read().dtypes)
    if set(df.columns) != set(dtypes):
        raise ValueError(
            f"{csv} has the columns {df.columns}, but {table} has {list(dtypes)}"
        )
    for name, inferred_type in df.dtypes:
        is_compatible = dtypes[name] in (inferred_type, WIDER_TYPES.get(inferred_type))
        if not is_compatible and not df.where(df[name].isNotNull()).isEmpty():
            raise ValueError(
                f"{name} is {inferred_type} in {csv}, but {dtypes[name]} in {table}"
            )
    return bulk_load(df, target, mode)


def load_bulk_files(bulk_files: DataFrame, namespace: str) -> DataFrame:
    """Append archived CSV files to their target tables, rejecting incompatible files entirely.

    A new table uses the most common schema among its files. Returns one row per file, with
    ``rows_loaded`` and the rejection reason, if any, in ``refusal``.
    """
    spark = bulk_files.sparkSession
    files = bulk_files.select("file_id", "table_name", "content")
    records = materialize(bulk.parse_records(files.drop("table_name")))
    profiles = materialize(bulk.profile_files(files, records))
    target_name = when(col("table_name").rlike(r"\A\w+\z"), lower("table_name"))
    targets = (
        profiles.select(target_name)
        .dropna()
        .distinct()
        .limit(MAX_TABLES_PER_LOAD + 1)
        .collect()
    )
    if len(targets) > MAX_TABLES_PER_LOAD:
        raise ValueError(f"One load can fill at most {MAX_TABLES_PER_LOAD} tables")

    def load_table(table_name: str) -> DataFrame:
        table_profiles = profiles.where(target_name == table_name)
        full_name = f"{namespace}.{table_name}"
        table = Table.existing(spark, full_name)
        dtypes = (
            dict(table.read().dtypes) if table else bulk.infer_columns(table_profiles)
        )
        validation_df = table_profiles.withColumn("refusal", bulk.refusal(dtypes))
        valid_files = materialize_join_side(
            validation_df.where(isnull("refusal")).select("file_id")
        )
        if valid_files.n_rows:
            df = bulk.cast_records(
                lookup_join(records, valid_files, ["file_id"], "left_semi"), dtypes
            )
            bulk_load(df, table or Table(spark, full_name, df.schema.toDDL()))
        return validation_df

    invalid_name_df = profiles.where(target_name.isNull()).withColumn(
        "refusal", lit("not a table name")
    )
    table_results = run_concurrently(spark, load_table, (row[0] for row in targets))
    rows_loaded = (
        when(isnull("refusal"), col("n_rows")).otherwise(0).alias("rows_loaded")
    )
    results_df = reduce(DataFrame.unionByName, table_results, invalid_name_df)
    return results_df.select("file_id", "table_name", rows_loaded, "refusal")


def bulk_load(df: DataFrame, table: Table, mode: str = "append") -> LoadReport:
    """Append to or overwrite a table, without deduplicating."""
    if mode not in WRITE_MODES:
        raise ValueError(f"The write mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "append":
        rows_retained = table.count()
        table.append(df)
    else:
        rows_retained = 0
        table.replace(df)
    rows_total = table.count()
    rows_loaded = rows_total - rows_retained
    return log_load_report(table, LoadReport(rows_loaded, 0, rows_loaded, rows_total))


def stage_files(
    landed_files: DataFrame, reports: str, extra_rejections: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the parsed rows of the valid files and the number of rejected files.

    Rejected files and their rejection reasons are listed in ``<reports>/refused_files``.
    """
    lines = materialize(landed.parse_lines(landed_files))
    rejections = landed.find_malformed_files(lines)
    if extra_rejections is not None:
        reasons = array_join(array_sort(collect_list("reason")), "; ").alias("reason")
        rejections = (
            rejections.unionByName(extra_rejections)
            .groupBy(*landed.FILE_KEY)
            .agg(reasons)
        )
    rejections = materialize_join_side(rejections)
    valid_lines = lookup_join(lines, rejections, landed.FILE_KEY, "left_anti").drop(
        "is_good"
    )
    return valid_lines, report_rows(rejections.rows, reports, "refused_files")


def report_rows(df: DataFrame, reports: str, name: str) -> int:
    """Write rows that need review to ``<reports>/<name>`` and return the row count."""
    n_rows = write_csv(df, f"{reports}/{name}")
    if n_rows:
        log.warning(
            "%d %s, listed in %s/%s", n_rows, name.replace("_", " "), reports, name
        )
    return n_rows


def report_rejected(lines: DataFrame, reports: str) -> int:
    """Report rows that cannot be upserted because the ticker or timestamp is missing."""
    return report_rows(lines.where(~has_key()), reports, "rejected_rows")


def log_load_report(table: Table, report: LoadReport) -> LoadReport:
    """Log the load metrics and return the report unchanged."""
    log.info(
        "%s: %d rows loaded, %d rejected, %d written, %d in total",
        table.name,
        report.rows_loaded,
        report.rows_rejected,
        report.rows_written,
        report.rows_total,
    )
    return report
