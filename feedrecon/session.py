"""Session settings and the shared work folder.

Jobs that store tables (histories, snapshots, reports, stream checkpoints) write below the folder
the cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables survive the loss of any executor and also serve to cut long lineages.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs rely on (UTC session zone, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store tables need a folder shared by all executors"
        )
    # On a single machine every folder is shared.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedrecon-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark)}/feedrecon/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    Later steps then start from files that outlive any executor instead of repeating the work.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_stamp(moment: _dt.datetime | None = None) -> str:
    """Timestamp used in report names: YYYYMMDD_HHMMSS."""
    return (moment or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
