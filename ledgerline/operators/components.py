"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but the smallest ones.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node's larger neighbours, then its smaller ones, are linked
    to its smallest neighbour. The number of rounds grows with the logarithm
    of the largest component. A node with many neighbours is handled by
    combined minima and joins, never as one group.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _all_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("smallest"))
        links = (
            large.join(smallest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one link, to a smaller node, or only links to larger ones."""
    end = lambda column, up: F.struct(F.col(column).alias("node"), F.lit(up).alias("up"))
    ends = links.select(F.inline(F.array(end("a", 1), end("b", 0))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links")).where("up > 0 AND links > 1").isEmpty()
