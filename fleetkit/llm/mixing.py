"""Mixing sources to target weights, at the level of blocks of documents.

Every source is cut into up to ``BLOCKS`` blocks by a keyed hash. Its target is met by whole passes over all its blocks
and, for what is left, by the first blocks of a keyed random order: the source's exact block quota.

The quotas are then split among the output shards by halving: each half gets its exact number of blocks, and how many of
them come from each source is a multivariate hypergeometric draw, down to single shards. Halving one random order of all
drawn blocks at its middle, and each half again, is such a tree, so a single distributed sort makes all its draws. The
shards' blocks are disjoint, and the documents of a shard are shuffled within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, numbered, read, staged

WEIGHTS = (5, 2, 1)     # of the sources in code point order, repeating
MOST_PASSES = 3         # no source is taken more often than this
BLOCKS = 1 << 16
SHARDS = 32
SEED = 20_240_501
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """(source, source_size) to (source, source_size, target): all sizes together are shared out by weight.

    No target exceeds ``most`` times its source's size; what that leaves over is shared out again by weight. Sources
    with the smallest size for their weight reach the limit first, so in that order the share of one unit of weight is
    known once all sources before are at their limit. A null source comes last in the order of weights.
    """
    everything = Window.partitionBy()
    named = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sizes = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(named - 1, F.lit(len(weights)))))
    tightest = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    unit = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    shared = F.first(F.when(F.col("unit") * F.col("weight") <= limit, F.col("unit")), ignorenulls=True).over(
        tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sizes.withColumn("unit", unit).withColumn("shared", shared)
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.col("shared") * F.col("weight")).alias("target")))


def _with(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join in which a null key meets a null key."""
    names = {k: fresh(k) for k in keys}
    same = [left[k].eqNullSafe(F.col(names[k])) for k in keys]
    return left.join(right.withColumnsRenamed(names), same, "left").drop(*names.values())


def _drawn(blocks: DataFrame, seed: int) -> DataFrame:
    """(source, block, source_size, target, passes): how often the mix takes each block."""
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    middle = F.sum("words").over(order) - F.col("words") / 2
    part = (middle <= F.col("target") - whole * F.col("source_size")).cast("int")
    return _with(blocks, source_targets(sizes), "source").select(
        "source", "block", "source_size", "target",
        F.least(whole.cast("int") + part, F.lit(MOST_PASSES)).alias("passes"))


def _dealt(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, block, shards): the output shard of each pass over a block. Shards get equal numbers of blocks."""
    place = F.xxhash64("source", "block", "pass", F.lit(seed))
    order = ("place", "source", "block", "pass")
    units = (drawn.filter("passes > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), "passes")))
             .select("source", "block", "pass", place.alias("place")))
    placed = numbered(staged(units.repartitionByRange(*order).sortWithinPartitions(*order)), "at")
    shard = F.floor(F.col("at") * shards / max(1, placed.count())).cast("int")
    return placed.groupBy("source", "block").agg(F.sort_array(F.collect_list(shard)).alias("shards"))


def draws(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", shards: int = SHARDS,
          seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with its ``size`` in words, its ``source_size`` and ``target``, and
    ``shards``: the output shard of each copy that the mix takes (none, one or several).

    Null texts have no words; repeated rows are taken alike. The same rows and seed give the same mix.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), words.alias("size"),
                       F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"))
    drawn = staged(_drawn(staged(rows.groupBy("source", "block").agg(F.sum("size").alias("words"))), seed))
    plan = _with(drawn, _dealt(drawn, shards, seed), "source", "block")
    return _with(rows, plan, "source", "block").select(
        "doc", "size", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixed(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", shards: int = SHARDS,
          seed: int = SEED) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy taken, in shard order and shuffled within a shard."""
    copies = draws(docs, source, text, key, shards, seed).select("doc", F.posexplode("shards").alias("copy", "shard"))
    shuffled = F.xxhash64(F.col("doc").getField(key), "copy", F.lit(seed))
    return (copies.repartitionByRange(shards, "shard").sortWithinPartitions("shard", shuffled).select("doc.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return draws(docs).select("doc.doc_id", "size", "source_size", "target",
                              (F.col("size") * F.size("shards")).cast("long").alias("taken"))
