"""Distribute this package to the executors so their Python workers can import it without installation."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.sources.storage import new_temp_path, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared directory and register it with `addPyFile`, once per application.

    Skipped if the package was imported from an archive (e.g. via `--py-files`), since Spark already has it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    zip_path = f"{new_temp_path(spark, _PACKAGE_DIR.name)}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
