"""Comparing the rows of large groups with each other in bounded parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_parts(rows: DataFrame, key: str, spread: str, part_rows: int) -> DataFrame:
    """Rows sorted into units (a column ``unit``) within which every two rows with the same ``key`` meet.

    A group of at most ``part_rows`` rows is one unit. A larger one is cut into parts (a column ``part``) by a hash of
    ``spread``; every part is a unit and every two parts are one, so no unit exceeds about twice ``part_rows``, and rows
    of different parts meet once. Keys with one row are left out.
    """
    sizes = rows.groupBy(key).count().filter("count > 1").select(
        key, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(spread), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64(key, F.least(other, own), F.greatest(other, own)))
    return rows.join(sizes, key).withColumns({"part": own, "unit": F.explode(pairs)}).drop("parts")


def by_unit(rows: DataFrame) -> DataFrame:
    """The rows of each unit next to each other, as :func:`groups_of` needs them."""
    return rows.repartition("unit").sortWithinPartitions("unit")


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` names a member of each row's component; returns it with the components of ``a[i]`` and ``b[i]`` merged."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit together; a unit may reach over several batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        units = batch.column("unit").to_numpy()
        if waiting and waiting[-1].column("unit")[-1].as_py() != units[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        borders = np.concatenate(([0], np.flatnonzero(units[1:] != units[:-1]) + 1, [len(units)]))
        for low, high in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if waiting and low:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(low, high - low))
    if waiting:
        yield pa.Table.from_batches(waiting)
