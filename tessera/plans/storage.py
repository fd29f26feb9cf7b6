"""Where jobs write their tables, checkpoints and stream state.

Everything goes under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``), so any
executor can read what another wrote and a lost executor costs only a
recomputation.  A session with no such folder is refused on a cluster.  In local
mode, where there is only one machine, a fresh temporary folder is taken
instead, as a test would.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh one in local mode if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def standing_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a table that is kept up with ``source``, the same for every call in an application."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
