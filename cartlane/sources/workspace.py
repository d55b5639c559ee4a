"""Where jobs put the tables they publish.

A job writes under a workspace root taken from the session: the setting
`cartlane.workspace` if present, else the cluster's shared checkpoint folder
(`spark.checkpoint.dir`). Only a local session with neither may fall back to
a fresh temporary folder, which is then also made its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

WORKSPACE_SETTING = "cartlane.workspace"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="cartlane-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_SETTING, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/cartlane"


@dataclass(frozen=True)
class Workspace:
    """A folder of one job run: lake, warehouse, outbox, checkpoints, each a subfolder."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Workspace:
        return cls(f"{workspace_root(spark)}/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
