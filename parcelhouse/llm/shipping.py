"""Make this library importable by Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import uuid
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import parcelhouse
from parcelhouse.session import new_temp_path
from parcelhouse.sources.folders import Folder

_distribution_lock = threading.Lock()
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library source and distribute it to executors via shared storage, once per Spark application."""
    package_dir = Path(parcelhouse.__file__).parent
    zip_buffer = io.BytesIO()
    with _distribution_lock:
        if spark.sparkContext in _initialized_contexts:
            return
        with ZipFile(zip_buffer, "w") as zip_file:
            for module_path in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, new_temp_path(spark, "library"))
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
        _initialized_contexts.add(spark.sparkContext)
