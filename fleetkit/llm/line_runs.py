"""Removing runs of lines that were seen before.

A repeated run of ``MIN_WORDS`` words or more is covered by the shortest runs of that many words that start or end at one
of its lines, so only those are compared, at most two for each line. The lines of all documents are one sequence of line
ids, and blocks of 1, 2, 4, ... lines are ranked: the rank of 2n lines comes from the ranks of the two halves. A block
that is alone drops out, since nothing that holds it repeats. Two runs of the same length are equal if the largest blocks
at their start and at their end, which overlap or meet, have equal ranks. Of equal runs the first stays and the lines of
the others are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, read, staged

MIN_WORDS = 50
SLICE_ROWS = 256            # texts whose lines are in memory together
WORD = r"[^\x20\x09-\x0D]+"


def _shortest_runs(words: np.ndarray, borders: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line, the lengths of the shortest run of ``min_words`` words that starts there and of the one that ends
    there (0 without one, or if it is among the first), and up to which length blocks from there lie in such a run.

    ``borders`` has the first line of each text, then the number of all lines."""
    total = np.concatenate(([0], np.cumsum(words)))
    line, sizes = np.arange(len(words)), np.diff(borders)
    low, high = np.repeat(borders[:-1], sizes), np.repeat(borders[1:], sizes)
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), line + 1)
    ahead = np.where(end <= high, end - line, 0)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, line)
    last = np.flatnonzero(start >= low)
    last = last[end[start[last]] != last + 1]
    behind = np.zeros(len(words), np.int64)
    behind[last] = last + 1 - start[last]
    reach = np.where(ahead > 0, ahead, high - line)
    np.maximum.at(reach, start[last], behind[last])
    return ahead, behind, reach


def _lines(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """(doc, line, body, ahead, behind, reach) for every line, see :func:`_shortest_runs`."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                part = part.filter(pc.is_valid(part.column(1)))
                lines = pc.split_pattern(part.column(1), "\n")
                body, sizes = lines.flatten(), pc.list_value_length(lines).to_numpy().astype(np.int64)
                borders = np.concatenate(([0], np.cumsum(sizes)))
                words = pc.count_substring_regex(body, WORD).to_numpy().astype(np.int64)
                ahead, behind, reach = _shortest_runs(words, borders, min_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(part)), sizes))),
                     pa.array(np.arange(len(body)) - np.repeat(borders[:-1], sizes)), body,
                     *map(pa.array, (ahead, behind, reach))], names=["doc", "line", "body", "ahead", "behind", "reach"])

    return docs.select(key, text).mapInArrow(
        split, f"doc {docs.schema[key].dataType.simpleString()}, line long, body string, "
               "ahead long, behind long, reach long")


def _repeated(rows: DataFrame, *content: str) -> DataFrame:
    """``rows`` (with doc and line) whose ``content`` another one shares, with ``rank``: the first of them."""
    place = F.struct("doc", "line")
    shared = rows.groupBy(*content).agg(F.min(place).alias("rank"), F.max(place).alias("last")).filter("rank != last")
    return rows.join(shared.drop("last"), list(content))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, lines): for each key with later copies of repeated runs, the numbers of their lines from 0."""
    lines = _lines(docs.filter(F.col(key).isNotNull()), key, text, min_words).select(
        "doc", "line", F.xxhash64("body").alias("id"), F.crc32("body").alias("check"), "ahead", "behind", "reach")
    blocks, size, later = staged(_repeated(lines, "id", "check").drop("id", "check")), 1, None
    runs = blocks.filter("ahead > 0").select("doc", "line", F.col("ahead").alias("length")).unionAll(
        blocks.filter("behind > 0").select("doc", (F.col("line") + 1 - F.col("behind")).alias("line"), "behind"))
    blocks = blocks.select("doc", "line", "reach", "rank")
    while True:
        first, last = blocks.select("doc", "line", F.col("rank").alias("first")), blocks.select(
            "doc", F.col("line").alias("at"), F.col("rank").alias("second"))
        whole = runs.filter(F.col("length").between(size, 2 * size - 1)).join(first, ["doc", "line"]).withColumn(
            "at", F.col("line") + F.col("length") - size).join(last, ["doc", "at"])
        found = staged(_repeated(whole, "length", "first", "second").filter(F.struct("doc", "line") != F.col("rank")).select(
            "doc", "line", (F.col("line") + F.col("length")).alias("end")))
        later = found if later is None else later.unionAll(found)
        second = blocks.select("doc", (F.col("line") - size).alias("line"), F.col("rank").alias("second"))
        size *= 2
        pairs = blocks.filter(F.col("reach") >= size).withColumnRenamed("rank", "first").join(second, ["doc", "line"])
        blocks = staged(_repeated(pairs, "first", "second").select("doc", "line", "reach", "rank"))
        if blocks.isEmpty():
            break
    farthest = later.groupBy("doc", "line").agg(F.max("end").alias("end"))
    runs = farthest.withColumn("seen", F.max("end").over(Window.partitionBy("doc").orderBy("line")))
    start = F.greatest("line", F.coalesce(F.lag("seen").over(Window.partitionBy("doc").orderBy("line")), F.lit(0)))
    return (runs.withColumn("start", start).filter("end > start")
            .groupBy("doc").agg(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1))).alias("lines")))


def _kept(text: Column, gone: Column) -> Column:
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # As an element of an array the text is split once, and not again for every line.
    return F.when(gone.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n", -1)), rest), F.lit(0)))


def without_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
                          ) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text, and a last column ``deleted_lines``.

    Copies are later by key, then by line. A document that is a copy throughout keeps its row with an empty text. Null
    texts stay null; rows with a null key stay as they are, and rows with the same key lose the same lines.
    """
    doc, lines = fresh("doc"), fresh("lines")
    found = repeated_lines(docs, key, text, min_words).withColumnsRenamed({"doc": doc, "lines": lines})
    number = F.coalesce(F.size(F.array_distinct(lines)), F.lit(0)).alias("deleted_lines")
    own = [_kept(docs[text], F.col(lines)).alias(text) if c == text else docs[c] for c in docs.columns if c != "deleted_lines"]
    return docs.join(found, docs[key] == found[doc], "left").select(*own, number)


def document_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages of whole lines that an earlier document has."""
    return without_repeated_runs(read(spark, root, "documents").select("doc_id", "text"))
