"""Session settings the ride jobs rely on, and where jobs may write scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Every ride time is UTC: naive ISO text is read as UTC and months are UTC months.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every job calls this before it plans."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str | None = None, app_name: str = "ridewright", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = {"spark.driver.memory": "16g"} if master and master.startswith("local") else {}
    for key, value in {**SESSION_CONF, "spark.ui.enabled": "false", **local, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return use_utc(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for files a job writes: ``spark.checkpoint.dir``.

    On a cluster it must be set (at session start): executors on other machines
    have to see what one job writes and the next one reads. The context's
    checkpoint folder is used when only that was set. Only a local session with
    neither gets a fresh temporary folder, which becomes its checkpoint folder so
    that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    existing = context.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ridewright-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder unique to one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
