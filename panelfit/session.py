"""Session-level helpers: shared checkpoint folder, run folders and materialisation.

Jobs cut long lineages (iterative fits, merges that overwrite what they read)
with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    Raises on a cluster session without ``spark.checkpoint.dir``: a folder on
    the driver's local disk would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="panelfit-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for the outputs of one job run."""
    return f"{checkpoint_root(spark)}/panelfit-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that is reused many times (model fitting, tuning).

    Uses a reliable checkpoint, so a lost executor costs a re-read of the
    checkpoint files rather than a recomputation from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
