"""Make the library importable on executors where it is not installed."""

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library source to the executors once. Call this before defining Python code that runs on them."""
    with _SHIP_LOCK:
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-source.zip"
        )
        # If the library is running from an archive, it was already submitted with the application.
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(
                    source_path, source_path.relative_to(_PACKAGE_DIR.parent)
                )
        spark.sparkContext.addPyFile(str(archive_path))
