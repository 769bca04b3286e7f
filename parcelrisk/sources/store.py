"""File-system helpers for stored tables and runs, through Hadoop's FileSystem.

Paths may live on any Hadoop-supported store; these helpers only test,
list and rename, and delete nothing but folders this library staged itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic on HDFS and local disks: readers see the old path or the new one.

    False if ``dst`` exists already; a rename onto a folder would move ``src`` into it.
    """
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a small text (a manifest or a marker) as a one-file text table."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the paths and their files' sizes and modification times.

    Spark lists the files and adds up a hash of each, so the driver handles one row per path.
    """
    h = hashlib.sha256()
    for path in paths:
        fs, p = _fs(spark, path)
        h.update(str(fs.makeQualified(p)).encode())
        if not fs.exists(p):
            h.update(b"missing")
            continue
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length", "modificationTime"))
        found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
        h.update(repr(tuple(map(str, found.first()))).encode())
    return h.hexdigest()[:20]
