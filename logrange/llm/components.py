"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (``node``, ``root``).

    ``links`` has two columns of node ids of one type; direction and repeats do not
    matter. Roots themselves get no row. Each round hangs the larger neighbours of
    every node on its smallest neighbour, then the smaller ones, which keeps components
    whole and shortens chains by half or more. Rounds end once nothing changes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = written(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    state = None
    while (now := _state(stars)) != state:
        state = now
        both = stars.union(stars.select("root", "node").toDF("node", "root")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("least", "node").alias("root"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = written(smaller.union(least.toDF("node", "root")).distinct(), "links")
    return stars


def _state(stars: DataFrame) -> tuple:
    """Enough about the links to tell whether a round changed them."""
    mixed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % (1 << 31))).first())
