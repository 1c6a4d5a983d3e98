"""Spark session set-up and the shared storage root.

Jobs that write tables or cut lineage need a folder every executor can see.
That folder is the cluster's ``spark.checkpoint.dir``; the library reads it
from the session and never picks a machine-local folder by itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "squadlake.warehouse.dir"


def build_session(
    master: str | None = None,
    app_name: str = "squadlake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session configured for the squad jobs.

    AQE stays on so small dimension sides are broadcast only after their
    runtime size is known, shuffles are coalesced and skewed join partitions
    are split. Arrow batches for the HTML pass are kept small because a page
    body can be tens of kilobytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_dir_of(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    live = spark.sparkContext.getCheckpointDir()
    if live:
        # getCheckpointDir adds a per-application subfolder; use its parent so
        # tables written by one application are found by the next.
        return os.path.dirname(live.rstrip("/"))
    return None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for staged, raw, star-schema and mart tables.

    ``squadlake.warehouse.dir`` wins when set; otherwise a ``squadlake``
    folder under the shared checkpoint folder is used, and failing that one
    under the session's table warehouse (``spark.sql.warehouse.dir``), which a
    cluster points at shared storage.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir_of(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/squadlake"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared root and read back, so later plans all see the same rows."""
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
