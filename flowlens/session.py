"""Session helpers and the shared folder for job outputs.

Jobs write intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them and lineage can be cut
by a written table.  A local session without that setting gets a fresh folder of
its own; a cluster session without it is an error, because a machine-local
folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "flowlens", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI.

    In local mode every task runs in the driver's heap, and each forest
    training task may hold up to 256 MB of split statistics, so the heap is
    sized for several of them at once.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared output folder, from ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new folder is made and
    registered as the session's checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            # Set on the session after start-up: let DataFrame.checkpoint() use it too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach "
            "(for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="flowlens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
