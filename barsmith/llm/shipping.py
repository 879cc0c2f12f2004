"""Distribute this package to the executors so they do not need it installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import barsmith
from barsmith.session import new_scratch_path
from barsmith.sources import files

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the sources to shared storage and register them with ``addPyFile``, once per application.

    Skipped if the package was imported from an archive, as it was then submitted with the job.
    """
    package_dir = Path(barsmith.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
