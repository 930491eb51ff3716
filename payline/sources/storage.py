"""Where jobs keep the tables and checkpoints they write.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary
folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

from payline.sources.tables import TableStore

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="payline-")
    spark.sparkContext.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
    return root


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh, empty table store for one run under the shared folder."""
    return TableStore(spark, f"{shared_root(spark)}/payline/{label}-{uuid.uuid4().hex[:12]}")
