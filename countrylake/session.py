"""Session helpers: checkpoint location and reading input tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_FLAG = "countrylake.shipped"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory, setting one only in local mode.

    On a cluster the directory must be a shared folder named by
    ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``); a machine-local
    folder would not survive a lost executor, so its absence is an error.  In local
    mode, where the driver is the only machine, a fresh temporary folder is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="countrylake-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before cutting lineage")


def table_path(folder: str, name: str) -> str:
    """Where the Parquet table ``name`` of an input folder lies."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from an input folder."""
    return spark.read.parquet(table_path(folder, name))


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, once per session.

    Pandas batch functions run in worker processes that import the library; the
    package is zipped and added with ``addPyFile``, which distributes it to every
    executor, including ones started later.
    """
    conf = spark.sparkContext.getConf()
    if conf.get(_SHIPPED_FLAG, None) == "true" or spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="countrylake-pyfiles-"), "countrylake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
