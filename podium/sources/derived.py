"""Derived tables written once per input and reused by later jobs.

Some intermediate tables are expensive and feed many jobs; the Elo history
is the main one.  :func:`derived_table` writes such a table below the work
folder, keyed by the input folder and a fingerprint of the input files (path,
size and modification time), and later jobs read it instead of recomputing.
A changed input gives a new fingerprint and so a fresh table.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import dataset_key, work_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A hash of every file below ``paths``: name, size and modification time."""
    h = hashlib.sha1()
    for path in sorted(paths):
        p, fs = _hadoop_fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``place``, then list it there; return the folder.

    Readers see a folder only once it is listed, so two sessions may write at the
    same time, and nothing that is being read is ever replaced.
    """
    folder = f"{place}/{uuid.uuid4().hex}"
    write(folder)
    spark.createDataFrame([(time.time(), folder)], "at double, folder string").coalesce(1).write.mode("append").parquet(
        f"{place}/published"
    )
    return folder


def published(spark: SparkSession, place: str) -> str | None:
    """The folder that was last listed below ``place``."""
    if not path_exists(spark, f"{place}/published"):
        return None
    newest = spark.read.schema("at double, folder string").parquet(f"{place}/published").orderBy(F.col("at").desc()).first()
    return newest["folder"] if newest else None


def derived_table(
    spark: SparkSession,
    root: str,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Read the derived table ``name`` for these inputs, building and writing it first if absent."""
    fp = input_fingerprint(spark, inputs)
    place = work_dir(spark, "derived", dataset_key(root), name, fp)
    return spark.read.parquet(published(spark, place) or publish(spark, place, lambda path: build().write.parquet(path)))
