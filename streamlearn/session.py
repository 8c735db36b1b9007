"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "streamlearn",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings this library is tuned for.

    AQE stays on so that shuffle partitions are coalesced for small
    micro-batches and split for skewed keys at scale; the UI is off because
    jobs here run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, model snapshots and quarantine tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; every
    executor and a restarted driver can reach it.  Only when the setting is
    absent and the session runs in local mode (tests, a laptop) is a fresh
    temporary folder taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streamlearn keeps checkpoints and "
            "model snapshots there and needs a folder every node can reach")
    folder = tempfile.mkdtemp(prefix="streamlearn-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
