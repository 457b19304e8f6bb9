"""Where jobs keep checkpoints, staged messages and result tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only when that setting is absent, as in a local session, is a fresh local
folder made and registered as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In a local session without the setting, a new local folder is made and
    registered; on a cluster the setting is required, since a folder on one
    machine is not shared with the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tunelog-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions used in pandas UDFs are then rebuilt on executors even where the
    package is not installed, instead of being imported there by name.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
