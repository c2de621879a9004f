"""Session helpers: where a job keeps its stored tables and checkpoints.

Jobs that store tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run, so that runs never
collide and nothing lands on a machine-local disk of a cluster node.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without one gets its own temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="casebook-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/casebook/{name}-{uuid.uuid4().hex[:12]}"


def session(cores: int | None = None) -> SparkSession:
    """The session of the command line: the master that spark-submit or the configuration names.

    ``cores`` asks for a local session with so many threads instead.
    """
    return local_session(cores) if cores else SparkSession.builder.appName("casebook").config("spark.ui.enabled", "false").getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for these jobs (tests, command line, timing)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("casebook")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
