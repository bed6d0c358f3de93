"""Session settings and output locations.

Jobs write tables (new stores, quarantines, checkpoints) under a shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
only when it is unset, as in local runs and tests, is a fresh local folder
taken and set for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quadforge", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set and Spark runs in local mode, a new local folder is made
    and set; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="quadforge-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quadforge/{job}/{uuid.uuid4().hex}"


def checkpoint(df, spark: SparkSession | None = None):
    """Reliable checkpoint in the shared folder, cutting the lineage."""
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)
