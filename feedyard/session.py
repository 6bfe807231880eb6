"""Session settings and the shared work folder.

Jobs that write tables put them under the folder named by the session's
``spark.checkpoint.dir``: on a cluster this must be shared storage that every
executor and the driver can reach. Only a local-mode session without that
setting (such as a test) gets a private temporary folder created for it.

Jobs that keep tables or stream progress from one call to the next do so when the
setting ``spark.feedyard.stateDir`` names a folder on shared storage; without it
every call starts afresh.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


STATE_DIR = "spark.feedyard.stateDir"


def build_session(master: str | None = None, app_name: str = "feedyard", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="feedyard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root; the first write creates it."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it from there."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder in which ``job`` keeps its state for the tables in ``base_dir``, or a fresh one without a state folder."""
    root = spark.conf.get(STATE_DIR, None)
    if not root:
        return new_work_dir(spark, job)
    return f"{root.rstrip('/')}/{job}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
