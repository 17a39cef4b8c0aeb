"""Session settings and the shared work folder.

Jobs that stage tables write them below the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A job never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    On a cluster it must be set. A local session (one machine, where a local
    folder is shared by every task) without one gets a new scratch folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or current
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to stage tables")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Write a frame that several branches of a plan read to the shared
    checkpoint folder and return it read back, so its input is scanned and
    parsed once and a lost executor recomputes from the checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", *parts)


def fresh_work_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so concurrent runs never collide."""
    return work_path(spark, job, uuid.uuid4().hex)
