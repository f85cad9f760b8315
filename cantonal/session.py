"""Session helpers: table lookup under a root folder and a shared working folder.

Jobs that cut lineage or keep streaming state write under the folder named by the session's
``spark.checkpoint.dir`` (a shared file system on a cluster), or under the warehouse folder when
a session has none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session, as a path or URI that Spark's writers take.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set, a
    folder under the session's warehouse is used: like the tables there, all executors see it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return str(configured).rstrip("/") or "/"


def stored(spark: SparkSession, path: str, schema: str, **options: str | bool) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing was ever written there. Damaged files fail when read."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # A remote (Spark Connect) session has no context; its folder must come from the setting.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it."""
    base = work_dir(spark)
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(base)
        except Exception:
            # A remote session has no context to register it with; jobs then write under
            # ``base`` themselves and never call ``DataFrame.checkpoint()``.
            return base
    return base


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the shared working folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
