"""Session helpers: a local session for the command line, and shared work folders."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from garpscan import __version__


def local_session(app: str = "garpscan", master: str = "local[*]") -> SparkSession:
    """A session with the settings the plans are tuned for (AQE and skew joins on, UTC)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )


# Session setting that records the private folder of a local session
# started without spark.checkpoint.dir.
_FALLBACK_KEY = "spark.garpscan.localCheckpointRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their restart state and staging tables there so that a lost
    executor or a restarted driver finds them.  Only a local session without
    the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_FALLBACK_KEY, None)
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for restartable jobs")
    root = tempfile.mkdtemp(prefix="garpscan-checkpoints-")
    # Remember the folder for the rest of the session, so every job resolves
    # the same root.
    spark.conf.set(_FALLBACK_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the same shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable work folder for one job over given inputs, under the checkpoint root.

    The folder name hashes the input locations and the library version, so
    runs over different data (or by a release that lays out its state
    differently) never share restart state, while a rerun resumes.
    """
    key = hashlib.sha1("\x00".join((__version__, *inputs)).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "garpscan", f"{job}-{key}")
