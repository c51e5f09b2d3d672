"""Removing lines that many sites share: navigation, notices, slogans.

A HyperLogLog sketch per line estimates on how many sites it stands; sketches merge
under aggregation, so a line on a third of all pages costs no more than others. Lines
whose estimate is close to the threshold are counted exactly before anything goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrange.llm.frames import written

#: Registers of a sketch, as a power of two, and three standard errors of its estimate.
SKETCH_BITS, SKETCH_ERROR = 12, 0.05


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def spread_lines(df: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """Hashes (``line``) of the lines that stand on at least ``min_sites`` distinct sites.

    Blank lines never count; rows without a site add none.
    """
    lines = df.select(F.col(site).cast("string").alias("site"), F.explode(_lines(F.col(text))).alias("line"))
    lines = lines.where(F.col("site").isNotNull() & (F.trim("line") != "")).select("site", F.xxhash64("line").alias("line"))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    margin = max(1.0, SKETCH_ERROR * min_sites)
    likely = written(
        lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites - margin), "likely-lines"
    )
    near = F.col("sites") <= min_sites + margin
    counted = lines.join(likely.where(near), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return likely.where(~near).union(counted.where(F.col("sites") >= min_sites)).select("line")


def copied_pages(df: DataFrame, key: dict[str, Column], min_sites: int, site: str = "source") -> DataFrame:
    """The keys of the texts that stand, whole and unchanged, on at least ``min_sites`` distinct sites."""
    pages = df.select(F.col(site).cast("string").alias("_site"), *(c.alias(n) for n, c in key.items()))
    return pages.groupBy(*key).agg(F.countDistinct("_site").alias("_sites")).where(F.col("_sites") >= min_sites).select(*key)


def remove_spread_lines(df: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """Take lines on ``min_sites`` or more sites out of every text.

    All columns stay; ``removed_lines`` is added. Only a text that itself stands
    unchanged on so many sites stays whole: it is one copied page, which is for
    document-level duplicate removal to settle. Any other text loses its shared lines,
    even if few or no lines remain. Null and empty texts stay as they are. Equal texts
    are handled once, and repeated rows all stay.
    """
    spread = spread_lines(df, min_sites, text, site)
    x = F.col(text)
    key = {"_hash": F.xxhash64(x), "_other": F.hash(x), "_size": F.length(x)}
    lines = df.select(*(c.alias(n) for n, c in key.items()), F.explode(_lines(x)).alias("_line"))
    lines = lines.select(*key, F.xxhash64("_line").alias("line"))
    # One row per text and line: copies of a text, and of a line in it, meet here.
    found = (
        lines.join(spread, "line", "left_semi")
        .distinct()
        .groupBy(*key).agg(F.collect_list("line").alias("_spread"))
        .join(copied_pages(df, key, min_sites, site), list(key), "left_anti")
    )
    kept = F.filter(_lines(x), lambda line: ~F.array_contains("_spread", F.xxhash64(line)))
    cut = F.col("_spread").isNotNull()
    cleaned = df.withColumns(key).join(found, list(key), "left").withColumn("_kept", F.when(cut, kept))
    return cleaned.select(
        *(
            F.when(cut, F.array_join("_kept", "\n")).otherwise(x).alias(c) if c == text else F.col(f"`{c}`")
            for c in df.columns
            if c != "removed_lines"
        ),
        F.when(cut, F.size(_lines(x)) - F.size("_kept")).otherwise(0).cast("long").alias("removed_lines"),
    )
