"""Table writers shared by the jobs (Parquet, overwrite semantics spelled out)."""

from __future__ import annotations

import datetime as dt

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df``."""
    w = clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows grouped by the partition columns before a partitioned write, so
    each task writes few partition folders. ``rebalance`` lets adaptive
    execution split a hot partition value over several tasks and merge small
    ones, so one busy day neither lands in one task nor leaves many tiny files."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    w = clustered(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _file_system(path: str):
    """(Hadoop file system, Hadoop path): a path without a scheme lies in the cluster's default file system."""
    sc = SparkContext.getOrCreate()
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def _names(path: str) -> list[str]:
    fs, jpath = _file_system(path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if is_folder(path) else []


def is_folder(path: str) -> bool:
    fs, jpath = _file_system(path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def table_exists(path: str) -> bool:
    """True when a Parquet table folder with any data or a finished write exists at ``path``."""
    return any(not n.startswith(("_", ".")) or n == "_SUCCESS" for n in _names(path))


def newest_version(path: str) -> int:
    """Number of the newest complete version of a table kept as ``path/1``, ``path/2``, ...; 0 without one."""
    return max((int(n) for n in _names(path) if n.isdigit() and "_SUCCESS" in _names(f"{path}/{n}")), default=0)


MAX_RANGES = 64   # ranges in one pushed-down predicate; closer ranges are merged beyond this


def _hour_ranges(rows: DataFrame, col: str, max_ranges: int = MAX_RANGES):
    """Predicate covering the clock hours of ``col`` present in ``rows``, for
    Parquet row-group skipping. Adjacent hours form one range; beyond
    ``max_ranges`` the ranges with the smallest gaps between them are merged
    (the predicate then covers a little more, never less)."""
    hours = sorted(r[0] for r in rows.select(F.date_trunc("hour", col)).distinct().collect() if r[0] is not None)
    ranges: list[list] = []
    for h in hours:
        if ranges and h <= ranges[-1][1]:
            ranges[-1][1] = h + dt.timedelta(hours=1)
        else:
            ranges.append([h, h + dt.timedelta(hours=1)])
    if len(ranges) > max_ranges:
        gaps = sorted(range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1])
        join_after = set(gaps[: len(ranges) - max_ranges])
        merged = [list(ranges[0])]
        for i in range(1, len(ranges)):
            if i - 1 in join_after:
                merged[-1][1] = ranges[i][1]
            else:
                merged.append(list(ranges[i]))
        ranges = merged
    terms = [(F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)) for lo, hi in ranges] or [F.lit(False)]
    while len(terms) > 1:  # balanced OR tree
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_by: list[str],
               cluster_by: str | None = None) -> int:
    """Append the rows whose key is not yet in the table at ``path``; return how many were appended.

    The check reads only the key columns of the partitions the rows fall in,
    so a rerun of a micro-batch after a failure appends nothing twice. With
    ``cluster_by`` (a timestamp that a repeated row carries unchanged), the
    check further reads only the clock hours of that column present in the
    rows, and appended files are sorted by it, so Parquet statistics skip
    the rest of each partition.
    """
    rows = rows.persist()
    try:
        new = rows
        if table_exists(path):
            existing = spark.read.parquet(path)
            if partition_by:
                # Partition values present in the rows (e.g. the days of one micro-batch): a short list.
                parts = [r[0] for r in rows.select(partition_by[0]).distinct().collect()]
                existing = existing.filter(F.col(partition_by[0]).isin(parts))
            if cluster_by:
                existing = existing.filter(_hour_ranges(rows, cluster_by))
            new = rows.join(existing.select(*partition_by, *key).distinct(), [*partition_by, *key], "left_anti")
        new = new.persist()
        try:
            count = new.count()
            if count:
                out = clustered(new, partition_by)
                if cluster_by:
                    out = out.sortWithinPartitions(*partition_by, cluster_by)
                (out.write.mode("append").partitionBy(*partition_by) if partition_by
                 else out.write.mode("append")).parquet(path)
        finally:
            new.unpersist()
    finally:
        rows.unpersist()
    return count
