"""Session settings the jobs rely on, read from the session and set only where unset."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, cut lineage and job output.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="thermoflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    _set_context_checkpoint_dir(spark, root)
    return root


def _set_context_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        context = spark.sparkContext
    except Exception:
        return  # a remote session has no context here; the server reads the setting
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint root."""
    root = checkpoint_root(spark)
    _set_context_checkpoint_dir(spark, root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job's sink or state."""
    return os.path.join(checkpoint_root(spark), "thermoflow", f"{name}-{uuid.uuid4().hex[:12]}")


def use_rocksdb_state(spark: SparkSession) -> None:
    """``transformWithState`` needs the RocksDB state store; keep any provider already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a costly input (such as parsed messages) feeds several passes of one plan:
    each pass then reads typed rows instead of recomputing them, and the lineage is cut,
    so a lost executor costs a re-read rather than a re-parse.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
