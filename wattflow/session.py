"""Session settings and the shared work folder.

Jobs that write tables (cleaned outputs, stores, stream checkpoints) put them
under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Only a local session without one gets a fresh
scratch folder, so nothing lands on a machine-local disk on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wattflow",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets one scratch folder for its lifetime.
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattflow-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """The output folder of ``job`` over ``source`` under the shared checkpoint folder.

    The folder depends only on the job and its input, so running the job
    again replaces its outputs (and a stream resumes from its checkpoint)
    instead of piling up new folders.  Without a source every call gets a
    fresh folder.
    """
    from wattflow import __version__

    key = hashlib.sha1(source.encode()).hexdigest()[:12] if source else uuid.uuid4().hex[:12]
    # The library version is part of the path: a new layout never resumes old state.
    return f"{checkpoint_root(spark)}/wattflow-{__version__}/{job}/{key}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder, making sure one is set.

    Cuts the lineage of a table that several later passes read; the files
    live on the shared folder, so they survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_table(df):
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Does for wide tables what ``reliable_checkpoint`` does for narrow ones: the
    columns are compressed, so they take a fraction of the space.
    """
    path = job_dir(df.sparkSession, "stored") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
