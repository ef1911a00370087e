"""Storage probes through Hadoop's FileSystem API.

They work on whatever store Spark reads (local disk, HDFS, object stores),
unlike Python's `os.path`, which only sees the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(path: str):
    # The active session is thread-local; outside it, reuse the existing default session.
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(path: str) -> bool:
    hpath, fs = _resolve(path)
    return bool(fs.exists(hpath))


def is_dir(path: str) -> bool:
    hpath, fs = _resolve(path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_file(path: str) -> bool:
    hpath, fs = _resolve(path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(path: str) -> list[str]:
    """Names of the entries directly under folder `path` (empty when it does not exist)."""
    hpath, fs = _resolve(path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def has_data(path: str) -> bool:
    """True when folder `path` holds an entry that is not a marker (names starting with '_' or '.')."""
    return any(not n.startswith(("_", ".")) for n in list_names(path))
