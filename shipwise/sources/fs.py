"""Small file-system helpers on the Hadoop FileSystem of a path (local, HDFS, object stores)."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False when the target already exists."""
    fs_, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs_.exists(dst):
        return False
    return bool(fs_.rename(src, dst))


def file_versions(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Size and time of change of every data file at or under the paths that match ``pattern``.

    Names that begin with ``_`` or ``.`` are left out, as Spark's readers do:
    markers such as ``_SUCCESS`` are replaced whenever files are added.
    """
    fs_, hpath = _fs(spark, pattern)
    out = {}
    for status in fs_.globStatus(hpath) or []:
        files = fs_.listFiles(status.getPath(), True)
        while files.hasNext():
            file = files.next()
            if not str(file.getPath().getName()).startswith(("_", ".")):
                out[str(file.getPath().toString())] = f"{file.getLen()}:{file.getModificationTime()}"
    return out


def folder_for_inputs(spark: SparkSession, base: str, fixed: dict[str, str],
                      growing: dict[str, str] | None = None) -> str:
    """A folder under ``base`` for results that are kept for the given input files.

    The same folder is returned as long as the ``fixed`` files are the same
    and the ``growing`` ones known so far are unchanged; new ones may have
    come. A replaced or removed file leads to a new, empty folder, so results
    of old input are never returned.
    """
    runs = sorted((int(name) for name in list_names(spark, f"{base}/inputs")), reverse=True)
    growing, number = growing or {}, (runs[0] if runs else 0)
    if runs:
        known = json.loads(spark.read.text(f"{base}/inputs/{number}").first()[0])
        if known["fixed"] != fixed or not known["growing"].items() <= growing.items():
            number += 1
        elif known["growing"] == growing:
            return f"{base}/{number}"
    fs_, hpath = _fs(spark, f"{base}/inputs/{number}")
    out = fs_.create(hpath, True)
    out.writeBytes(json.dumps({"fixed": fixed, "growing": growing}) + "\n")
    out.close()
    return f"{base}/{number}"
