"""Session defaults and the shared output folder.

Jobs that write (splits, run records, models, stream progress) put their
tables under one folder on shared storage. That folder comes from the
session: ``spark.riskloom.workspace`` when set, otherwise a ``riskloom``
folder inside the checkpoint directory that the cluster names in
``spark.checkpoint.dir``, otherwise one inside the session's warehouse
folder. Nothing is ever written to a machine-local temp dir.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.riskloom.workspace"


def build_session(master: str | None = None, app_name: str = "riskloom", **conf: str) -> SparkSession:
    """Create or get a session with the settings this library is tuned for.

    AQE re-plans joins and coalesces small shuffles at run time, and its
    skew-join handling splits hot keys; the UI server stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint directory, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def workspace(spark: SparkSession) -> str:
    """Root folder for every table this library writes."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    cp = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not cp:
        raise RuntimeError(f"no output folder: set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared path")
    return cp.rstrip("/") + "/riskloom"


def job_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs reading one input folder.

    Runs over different input folders keep separate outputs; the folder name
    carries a short digest of the input path. A URI counts as it is given, a
    plain path as an absolute one.
    """
    full = data_dir.rstrip("/") if ":" in data_dir.split("/")[0] else os.path.abspath(data_dir)
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{workspace(spark)}/{base}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable when the session names a checkpoint dir in conf only."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir():
        return
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        sc.setCheckpointDir(cp)


def cut_lineage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` on shared storage and return a DataFrame reading it.

    Uses ``checkpoint()`` when the session has a checkpoint directory, and
    otherwise writes a Parquet table under the output folder and reads it
    back. Either way the result no longer depends on ``df``'s lineage, so a
    lost executor recomputes nothing before this point.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = f"{workspace(spark)}/staging/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
