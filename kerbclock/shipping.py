"""Distribute the library to executors so Python workers can import it without installing it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from kerbclock.sources.scratch import create_scratch_folder
from kerbclock.sources.storage import Storage, join_path

_PACKAGE = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package was imported from an archive (e.g. --py-files), it is already distributed.
        if sc not in _shipped_contexts and _PACKAGE.is_dir():
            zip_path = join_path(
                create_scratch_folder(spark, "code"), f"{_PACKAGE.name}.zip"
            )
            Storage(spark).write(zip_path, _zip_package())
            sc.addPyFile(zip_path)
            _shipped_contexts.add(sc)
