"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
Spark an accurate size, which determines whether it can be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farehouse.storage.filesystem import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Snappy only compresses repeated sequences, so it does not shrink random ids or coordinates.
PARQUET_CODEC = "zstd"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> TemporaryFolder:
    """Create an empty folder that lasts until the enclosing `scratch_scope` or application exits."""
    parent = (scoped and _scope.get()) or Location(spark, _checkpoint_folder(spark))
    return (parent / f"farehouse-{uuid.uuid4().hex}").create_owned_folder()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit.

    DataFrames materialized inside the block cannot be read after it exits.
    """
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.release()


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads the stored result."""
    spark = rows.sparkSession
    path = str(folder or create_scratch_folder(spark) / "rows")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()
