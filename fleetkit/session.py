"""Session helpers: a tuned local session for development, and the shared
folders (checkpoints, warehouse) that jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "fleetkit.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_CONF = "fleetkit.local.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fleetkit",
                  checkpoint: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for (UTC, AQE, Arrow, no UI).

    ``checkpoint`` names the checkpoint folder (``spark.checkpoint.dir``);
    it can only be given when the session is first built.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names shared storage). Only a
    local session without it gets a fresh private folder of its own.
    """
    path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="fleetkit-ckpt-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for results that are both written and returned."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``fleetkit.warehouse.dir`` if set,
    else a ``warehouse`` folder inside the shared checkpoint folder."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if not path:
        path = os.path.join(checkpoint_dir(spark), "warehouse")
        spark.conf.set(WAREHOUSE_CONF, path)
    return path


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings that keep tasks near ``target_partition_bytes`` for an input of
    ``input_bytes`` on ``cores`` executor cores.

    Scans split files at the target size; the initial shuffle width covers
    the input at that size (at least three waves of tasks) and adaptive
    execution then coalesces small partitions toward the same advisory size
    and splits skewed join partitions (a partition five times the median and
    above four times the target counts as skewed).
    """
    shuffle = max(cores * 3, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 4),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }


def apply_scale_settings(spark: SparkSession, root: str, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Size the session for the tables under ``root`` (their total bytes, read
    from the file system) and the cores the cluster has; returns what was set."""
    sc = spark.sparkContext
    jroot = sc._jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(sc._jsc.hadoopConfiguration())
    size = fs.getContentSummary(jroot).getLength()
    settings = scale_settings(int(size), sc.defaultParallelism, target_partition_bytes)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
