"""Small file-system operations on the cluster's shared storage.

Spark has no public Python API for existence checks or renames, so these go
through the Hadoop ``FileSystem`` of the session, which works the same on a
local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file; not so for a folder or if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()] if fs.exists(hpath) else []


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename of a file or directory on one file system; raises if it fails."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    try:
        done = fs.rename(hsrc, hdst)
    except Py4JJavaError as error:
        raise OSError(f"could not rename {src} to {dst}") from error
    if not done:
        raise OSError(f"could not rename {src} to {dst}")


def swap_in(spark: SparkSession, fresh: str, table: str, aside: str) -> None:
    """Put the folder ``fresh`` in the place of ``table``, which moves to ``aside``.

    If the new folder can't be moved, the old table goes back and the error is raised.
    """
    had_table = path_exists(spark, table)
    if had_table:
        rename(spark, table, aside)
    try:
        rename(spark, fresh, table)
    except Exception:
        if had_table:
            rename(spark, aside, table)
        raise


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their work tables there so that every executor can read them
    and lineage can be cut without a machine-local folder. A session on one
    machine that names none gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tripledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str = "tripledger") -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """A fresh folder for work tables, removed when this Python process ends."""
    path = new_run_dir(spark, "scratch")
    atexit.register(_remove_own, spark, path)
    return path


def _remove_own(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended first
        fs, hpath = _fs_and_path(spark, path)
        fs.delete(hpath, True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on the executors that did it.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
