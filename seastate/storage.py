"""Where jobs write: folders under the cluster's shared checkpoint directory.

Jobs that persist tables, snapshots or stream progress write below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor can reach. Only a single-machine session (a
``local`` master) without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only when the
    session runs on one machine and has none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seastate-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return os.path.join(shared_dir(spark), "seastate", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a new lineage.

    Reliable checkpoints survive executor loss, unlike local ones.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
