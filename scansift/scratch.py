"""Scratch storage for intermediate results that must survive executor loss.

All data is stored under the shared folder configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from scansift.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder on shared storage, initializing it if needed.

    Local sessions fall back to a temporary folder. On a cluster, ``spark.checkpoint.dir`` is
    required because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_folder or _create_temp_folder(spark))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="scansift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return a side output's path under ``folder``, or a scratch path if no folder is given."""
    return f"{folder}/{name}" if folder else new_scratch_path(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that repeated reads do not recompute it.

    An already materialized DataFrame is returned unchanged, so operators can materialize their
    inputs without knowing whether the caller already did.
    """
    if df in _materialized:
        return df
    get_shared_folder(df.sparkSession)
    materialized_df = df.checkpoint()
    _materialized.add(materialized_df)
    return materialized_df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide or large DataFrame as Parquet so that reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df
