"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "tablelens"
ROWS_PER_BLOCK, BLOCKS_PER_TASK = 25_000, 40


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tablelens") -> SparkSession:
    """A session in UTC without the web UI; master and shuffle partitions stay as submitted unless given."""
    builder = SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set (it has to be visible to every executor and survive
    the loss of any of them). Only a local session without the setting gets a fresh folder of
    its own, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="tablelens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession, rows: int) -> int:
    """How many tasks should share long work on ``rows``: one for few rows, else all cores, and more for very many."""
    blocks = -(-rows // ROWS_PER_BLOCK)
    return max(1, min(blocks, max(spark.sparkContext.defaultParallelism, blocks // BLOCKS_PER_TASK)))
