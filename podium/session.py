"""Session helpers: the shared work folder and a local session for tests.

Jobs that write tables (ingest outputs, model bundles, streaming state) put
them below one work folder.  On a cluster that folder must be shared storage,
so it is derived from ``spark.checkpoint.dir``, the setting that already names
such a place.  ``podium.work.dir`` overrides it.  Only a local-mode session
without either setting falls back to one fixed folder under the system
temporary directory, so that local sessions started one after another share
their saved models and derived tables.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "podium.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_FOLDER = "podium-local"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = _conf(spark, CHECKPOINT_CONF)
    if base is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage "
                "so that iterative jobs can cut their lineage"
            )
        base = os.path.join(tempfile.gettempdir(), LOCAL_FOLDER, "checkpoints")
        spark.conf.set(CHECKPOINT_CONF, base)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared work root, e.g. ``work_dir(spark, "models", key)``."""
    root = _conf(spark, WORK_DIR_CONF)
    if root is None:
        base = _conf(spark, CHECKPOINT_CONF)
        if base is None:
            ckpt = ensure_checkpoint_dir(spark)
            base = os.path.dirname(ckpt.rstrip("/"))
        root = base.rstrip("/") + "/podium-work"
        spark.conf.set(WORK_DIR_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def dataset_key(root: str) -> str:
    """A short stable key for an input folder, so outputs of two inputs never mix."""
    norm = os.path.abspath(root) if "://" not in root else root
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def local_session(app: str = "podium", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and examples expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
