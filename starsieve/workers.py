"""Make this package importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from starsieve.sources.scratch import new_scratch_folder

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's code to the executors, once per application.

    Call this before defining a UDF or any other function that runs in Python on the executors.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = new_scratch_folder(spark, "code")
        zip_location = (folder / f"{folder.name}.zip").absolute()
        zip_location.write_bytes(buffer.getvalue(), replace=False)
        context.addPyFile(zip_location.uri)
        _shipped_app_ids.add(context.applicationId)
