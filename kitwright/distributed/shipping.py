"""Distribute this library to executors for the few jobs that run Python code inside tasks."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from kitwright.distributed.scratch import write_scratch_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send this library's modules to the executors once per application, so it need not be installed there."""
    package_root = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        # If the package is not a directory, it came from a ``--py-files`` archive that executors already have.
        if spark.sparkContext in _shipped_contexts or not package_root.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_root.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_root.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            write_scratch_file(spark, "kitwright-modules.zip", zip_buffer.getvalue())
        )
        _shipped_contexts.add(spark.sparkContext)
