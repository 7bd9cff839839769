"""Spark session settings suited to the reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "granary",
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off.

    On a cluster leave ``master`` unset and set ``shuffle_partitions`` high
    (for example a few per core): adaptive execution coalesces shuffle
    partitions down to ``partition_bytes`` each and splits skewed join
    partitions at run time.  Scan splits use the same size, so a task's input
    and its shuffle output stay in the same range and fit executor memory.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, so that ``DataFrame.checkpoint()`` can cut lineage.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Where none is set, a folder of the
    warehouse is used, which all executors share as well.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one job's output under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a work folder and read it back, so that what follows doesn't repeat the work before it."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
