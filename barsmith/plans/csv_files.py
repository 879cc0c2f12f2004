"""Queries over landed bar CSV files and analyst uploads."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs import loading
from barsmith.jobs.analysis import prepare_uploads
from barsmith.operators import landed, uploads
from barsmith.plans.workspace import Workspace
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.sources import layouts
from barsmith.sources.dataset import Dataset
from barsmith.sources.tables import create_namespace


def landed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's validation status and first malformed line."""
    files_df = Dataset(spark, data_dir).landed
    return landed.validate_files(files_df, landed.parse_lines(files_df)).drop("path")


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files with the fixed bar schema, skipping rejected files."""
    reports_path = Workspace(spark, "csv_scan").path("reports")
    lines_df, _ = loading.stage_files(Dataset(spark, data_dir).landed, reports_path)
    return lines_df.select("file_id", *BAR_COLUMNS)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file."""
    return landed.infer_column_types(Dataset(spark, data_dir).landed).drop("path")


def csv_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into a copy of the bar table and return the result."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "csv_upsert")
    bars_table = workspace.seeded_table("bars", layouts.BARS, dataset.bars)
    loading.upsert_csv(dataset.landed, bars_table, workspace.path("reports"))
    return bars_table.read()


def csv_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed files that match the schema to a copy of the bar table and return the result."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "csv_append")
    bars_table = workspace.seeded_table("bars", layouts.BARS, dataset.bars)
    loading.append_csv(dataset.landed, bars_table, workspace.path("reports"))
    return bars_table.read()


def bulk_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk files into new tables with inferred schemas and return each file's status."""
    workspace = Workspace(spark, "bulk_load")
    create_namespace(spark, workspace.namespace, workspace.path("tables"))
    return loading.load_bulk_files(
        Dataset(spark, data_dir).read("bulk_files"), workspace.namespace
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each upload's header and report whether it is valid for analysis."""
    return uploads.check_headers(Dataset(spark, data_dir).uploads).drop("path")


def derive_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for uploaded rows, deriving the return and target columns if absent."""
    reports_path = Workspace(spark, "uploads").path("reports")
    return prepare_uploads(Dataset(spark, data_dir).uploads, reports_path).select(
        *uploads.LINE_KEY,
        *BAR_KEY,
        "daily_return",
        "target",
        "return_lag1",
        "volatility_5d",
        "volatility_20d",
    )
