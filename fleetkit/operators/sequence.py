"""Order-dependent operators that stay balanced when one key is hot.

A window partitioned only by a key (a vehicle, a day) sends all of that
key's rows to one task. These helpers split the ordering into buckets (an
hour of pings, a block of order ids) so the heavy window runs per
(key, bucket), and they fix the bucket borders with a small per-bucket
summary: exact results, with no task larger than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_number_bucketed(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    out: str = "rn",
) -> DataFrame:
    """``row_number()`` over ``partition_cols`` ordered by ``bucket`` then
    ``order_cols`` (the bucket must be a coarse non-decreasing function of
    the order, e.g. ``order_id div 65536``).

    Rows are numbered inside each (partition, bucket) and shifted by the
    number of rows in the earlier buckets of the same partition; the offset
    table has one row per bucket.
    """
    d = df.withColumn("_bkt", bucket)
    counts = d.groupBy(*partition_cols, "_bkt").agg(F.count("*").alias("_bn"))
    ws = (Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()).orderBy("_bkt")
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_bn").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_bn")
    wi = Window.partitionBy(*partition_cols, "_bkt").orderBy(*order_cols)
    return (
        d.withColumn("_r", F.row_number().over(wi))
        .join(offsets, [*partition_cols, "_bkt"])
        .withColumn(out, (F.col("_r") + F.col("_off")).cast("int"))
        .drop("_r", "_off", "_bkt")
    )


def with_neighbor(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    bucket: Column,
    direction: str = "next",
    prefix: str | None = None,
) -> DataFrame:
    """Add the next (or previous) row's ``order_cols + carry_cols`` within
    ``key_cols`` in ``order_cols`` order, as ``<prefix><col>`` columns.

    ``bucket`` must be a non-decreasing function of the ordering (e.g. the
    hour of a timestamp). Inside a bucket ``lead``/``lag`` answers; the last
    (first) row of a bucket takes the first (last) row of the next
    (previous) non-empty bucket from a per-bucket summary.
    """
    nxt = direction == "next"
    prefix = prefix if prefix is not None else ("next_" if nxt else "prev_")
    fields = [*order_cols, *carry_cols]
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    d = df.withColumn("_bkt", bucket)
    wi = Window.partitionBy(*key_cols, "_bkt").orderBy(*order_cols)
    d = d.withColumn("_nb", (F.lead if nxt else F.lag)(row).over(wi))
    edge = (F.min if nxt else F.max)(row).alias("_edge")
    summ = d.groupBy(*key_cols, "_bkt").agg(edge)
    ws = Window.partitionBy(*key_cols).orderBy("_bkt")
    summ = summ.withColumn("_adj", (F.lead if nxt else F.lag)("_edge").over(ws)).select(*key_cols, "_bkt", "_adj")
    d = d.join(summ, [*key_cols, "_bkt"], "left").withColumn("_nb", F.coalesce("_nb", "_adj"))
    for c in fields:
        d = d.withColumn(prefix + c, F.col("_nb")[c])
    return d.drop("_nb", "_adj", "_bkt")


def hour_bucket(ts: str) -> Column:
    """Hours since the epoch of a timestamp column (bucket for ping sequences)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)).cast("long")
