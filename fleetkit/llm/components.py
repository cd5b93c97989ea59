"""Connected components of a large graph by alternating star contraction.

Every round is a handful of aggregations and joins on node ids. Minima are aggregated before the shuffle and joined
back, so a node with very many neighbours is never gathered in one task; links never reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkit.llm.tables import staged


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of node ids, in any direction and with repeats.

    Returns (node, root): for every node with a link to another one, the smallest node reachable from it (roots map
    to themselves). Links with a null end and links of a node with itself say nothing and are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = staged(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _lowest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _lowest(large)
        small = large.join(low, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = staged(small.unionAll(low.select("u", F.col("m").alias("v"))).distinct())
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
