"""Connected components of a link table, as DataFrame joins.

Alternates two steps on the links until nothing changes: every node hands
its larger neighbours to its smallest one, then its smaller neighbours.  Each
component ends as a star around its smallest node, after a number of rounds
that grows with the logarithm of its size.  The smallest neighbour is a
partial aggregate followed by a join, so a node with very many links is
combined before the shuffle and split by adaptive execution after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.session import ensure_checkpoint_dir


def _checksum(links: DataFrame) -> tuple:
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")),
        ).first()
    )


def _hand_over(links: DataFrame) -> DataFrame:
    """Links of ``a``'s neighbours ``b``, and of ``a`` itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    handed = links.join(least, "a").select(F.col("b").alias("x"), "m")
    return (
        handed.unionByName(least.select(F.col("a").alias("x"), "m"))
        .where("x <> m")
        .select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b"))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    Nulls and links of a node to itself are ignored, repeated links count
    once, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _checksum(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Only larger neighbours move in the first step: smaller ones keep their own link to the node.
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        current = _hand_over(large).checkpoint()
        after = _checksum(current)
        if after == before:
            break
        before = after
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
