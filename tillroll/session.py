"""Session settings and the shared work folder.

The settings below are what the analyses are tuned for: adaptive execution
re-plans joins from runtime sizes (small sides become broadcasts only after
their real size is known) and splits skewed shuffle partitions, and the
session time zone is pinned so that timestamp-free types never shift.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Broadcast only what adaptive execution has measured at run time; the
    # static planner's estimates come from compressed file sizes and can be far too small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tillroll",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: spark.checkpoint.dir, or else the warehouse folder.

    Jobs keep their written tables, stream checkpoints and snapshots below it. If
    the session has no checkpoint folder yet, this one becomes it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not base and current:
        # setCheckpointDir puts a per-application subfolder below the named one.
        base = posixpath.dirname(current.rstrip("/"))
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    if not current:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


# Version of the stored state layout. A stream checkpoint only restarts the
# same stateful plan, so any change to a job's stateful operators or written
# tables bumps this and the job starts over in a new folder.
STATE_LAYOUT = 5


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's outputs and state for one input folder.

    The input folder is part of the name, so two inputs never share state and a
    restart over the same input finds its own checkpoint again.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillroll/layout{STATE_LAYOUT}/{job}/{digest}"
