"""Session set-up and the shared work folder.

Every timestamp in this library is an instant; text renderings of time are
made explicitly in UTC or in a named zone, so results do not depend on the
session time zone.  Jobs that must cut lineage or keep streaming state write
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "eventflow", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; Arrow speeds the few pandas steps.  ``conf``
    adds or overrides settings, for example ``spark.checkpoint.dir``, which
    must be given before the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # keep streaming state on disk, not in the executors' heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and published snapshots live below it,
    so a lost executor or a restarted job finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    A fresh run id gives a fresh folder; passing the id of an earlier run
    resumes it (its checkpoint and output are found again).
    """
    return f"{checkpoint_root(spark)}/eventflow/{job}/{run_id or uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written in this run, on whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
