"""Run this package's Arrow functions in the Python workers of executors."""

import io
import threading
import zipfile
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farehouse.storage.scratch import create_scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Workers hold several arrays per byte of text, so Spark's default of 64 MB is too much.
DEFAULT_BATCH_BYTES = 4 << 20

_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Send the library to the executors, once, and bound Arrow batches unless the user has."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            _ship_package(spark)
            _prepared_contexts.add(spark.sparkContext)


def arrow_column(
    function: Callable[..., pa.Array], returns: str, *inputs: Column | str
) -> Column:
    """The column that `function` computes from one Arrow array per input, batch by batch."""

    def run_and_release(*arrays: pa.Array) -> pa.Array:
        # A worker outlives its tasks. With an allocator each, Arrow and numpy both keep their peak.
        pa.set_memory_pool(pa.system_memory_pool())
        result = function(*arrays)
        pa.system_memory_pool().release_unused()
        return result

    run_and_release.__name__ = function.__name__
    prepare_workers(SparkSession.active())
    return F.arrow_udf(run_and_release, returns)(*inputs)


def _ship_package(spark: SparkSession) -> None:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_modules(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
    # Executors that join later fetch the file too, so it must last as long as the application.
    folder = create_scratch_folder(spark, scoped=False)
    file = folder / f"{_PACKAGE_NAME}-{folder.identifier()}.zip"
    file.create_file(content.getvalue())
    spark.sparkContext.addPyFile(str(file))


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
