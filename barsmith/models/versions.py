"""Versioned model storage, for replacing a model without downtime.

Each model is written to a new folder under ``<location>/versions``. Only then is
``<location>/manifest.json`` updated to point to it. A version folder can also be loaded directly.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from barsmith.sources import files


def publish_version(
    spark: SparkSession,
    location: str,
    manifest: dict,
    write_model: Callable[[str], None],
) -> None:
    """Call ``write_model`` with a new version folder, then mark that version as current."""
    version = uuid.uuid4().hex
    folder = f"{location}/versions/{version}"
    write_model(folder)
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    files.write_json(
        spark, f"{location}/manifest.json", manifest | {"version": version}
    )


def get_current_version(spark: SparkSession, location: str) -> tuple[str, dict]:
    """Return the folder and manifest of the current model version."""
    manifest = files.read_json(spark, f"{location}/manifest.json")
    if not manifest:
        raise FileNotFoundError(f"No model is stored at {location}")
    version = manifest.pop("version", None)
    return f"{location}/versions/{version}" if version else location, manifest


def is_stored(spark: SparkSession, location: str) -> bool:
    return bool(files.read_json(spark, f"{location}/manifest.json"))
