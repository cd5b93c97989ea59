"""Reading the corpus tables, and small helpers that the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.session import checkpoint_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation and
    later steps see the same rows in the same order."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is built and computed within leaves no shuffle files: Spark removes them as soon as each action has ended.

    For large steps whose results are written or staged. By default the files stay until the driver's memory is cleaned.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def fresh(prefix: str) -> str:
    """A column name that no input column has."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2 ... over all rows in partition order, without moving a row.

    ``rows`` must come from :func:`staged`, whose partitions and row order stay as they are. Only one count per
    partition reaches the Spark driver.
    """
    part, at = fresh("part"), fresh("at")
    placed = rows.withColumns({part: F.spark_partition_id(), at: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    sizes = dict(placed.groupBy(part).count().collect())
    starts, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        starts.append(total)
        total += sizes.get(p, 0)
    start: Column = F.get(F.lit(starts), F.col(part)) if starts else F.lit(0)
    return placed.withColumn(name, (start + F.col(at)).cast("long")).drop(part, at)
