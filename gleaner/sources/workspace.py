"""Where jobs keep their working state: checkpoints, run folders and cut lineage.

All working state lives under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that every executor and
the Spark driver can reach. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir``; when it is unset and the session runs in local
    mode, a new folder is made and set as the session's checkpoint folder. A
    cluster session without the setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="gleaner-checkpoints-")
        try:
            spark.conf.set(CHECKPOINT_SETTING, root)
        except Exception:
            # Some sessions refuse runtime changes to core settings; the
            # context's checkpoint folder set below is what checkpoints use.
            pass
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    files.make_folder(spark, path)
    return path


def checkpoint_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` materialized to the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
