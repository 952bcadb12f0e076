"""Places liked by the same users.

Likes form a sparse table of users and places, and two places are as similar
as the cosine of their columns.  Users with few likes are counted first.  Their
pairs already give each place a similarity that its list reaches at least, and
of the pairs of users with many likes only those are formed that could still
reach it.  The lists are exact: a pair that is left out ranks behind ``n``
others at both of its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.operators.ratings import dealt_by

#: Likes up to which all pairs of a user's places are counted at once.
FEW_LIKES = 100
#: Likes of one user that a task joins with the user's others.
PIECE_LIKES = 1_000


def likes(valid: DataFrame, at_least: float = 4.0) -> DataFrame:
    """The (user_id, place_id) pairs whose valid ratings average ``at_least`` or more."""
    means = valid.groupBy("user_id", "place_id").agg(F.avg("rating").alias("mean"))
    return means.where(F.col("mean") >= F.lit(at_least)).select("user_id", "place_id")


def _closeness(common: Column, others: Column) -> Column:
    """Orders the partners of one place as their cosine does; equal cosines give equal doubles."""
    return common.cast("double") * common / others


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b", "common").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))


def counted_pairs(lists: DataFrame, at_least: int, n_pairs: int) -> DataFrame:
    """(a, b, common) of the pairs in ``lists``, about ``n_pairs``, that occur ``at_least`` times.

    A list has a place ``a`` and ``others`` that one user likes too.  It is
    much smaller than its pairs, which are formed only where they are counted.
    """
    pairs = dealt_by(lists, ["a"], n_pairs).select("a", F.explode("others").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= F.lit(at_least))


def co_rated_places(
    valid: DataFrame,
    n: int = 10,
    min_common: int = 2,
    few_likes: int = FEW_LIKES,
    piece_likes: int = PIECE_LIKES,
) -> DataFrame:
    """Each place's ``n`` places most liked by the same users, from ``valid`` ratings.

    ``common`` users like both places; ``similarity`` is ``common`` over the
    square root of the product of both places' numbers of likers.  Equal
    similarities go by more common users, then the smaller id.  Pairs with
    fewer than ``min_common`` common users don't count.  ``few_likes`` and
    ``piece_likes`` change the plan, not the result.
    """
    liked = likes(valid).checkpoint()
    degrees = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("likes")).where("likes > 1")
    # Most pairs of busy users are left out below; each of their likes counts for as many as others have at most.
    n_pairs = (degrees.agg(F.sum(F.col("likes") * F.least("likes", F.lit(few_likes)))).first()[0] or 0) // 2
    busy = F.col("likes") > F.lit(few_likes)
    dealt = liked.join(degrees, "user_id")
    sizes = dealt.groupBy("place_id").agg(F.count_if(busy).alias("from_busy"), F.count_if(~busy).alias("from_others"))
    # Users with a single like count for a place's size, but form no pair.
    totals = liked.groupBy("place_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(min_common))
    rows = dealt.join(totals.join(sizes, "place_id"), "place_id").checkpoint()

    # In each pair, a is the place that fewer users like, so that no popular place gathers long lists.
    liked_by_one = F.sort_array(F.collect_list(F.struct("n", "place_id")))
    few = rows.where(~busy).groupBy("user_id").agg(liked_by_one.alias("l")).where(F.size("l") > 1)
    few = few.select(F.posexplode("l.place_id").alias("i", "a"), F.col("l.place_id").alias("ids")).select(
        "a", F.slice("ids", F.col("i") + 2, F.size("ids")).alias("others")
    ).where(F.size("others") > 0)

    sizes = totals.select(F.col("place_id").alias("b"), F.col("n").alias("n_b"))
    closeness = _closeness(F.col("common"), F.col("n_b"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("closeness")))
    reached = _both_ways(counted_pairs(few, min_common, n_pairs)).join(sizes, "b").withColumn("closeness", closeness)
    reached = reached.withColumn("rank", rank).where(F.col("rank") <= F.lit(n)).where(F.col("rank") == F.lit(n))
    reached = reached.select(F.col("a").alias("place_id"), F.col("closeness").alias("reached"))

    # Each piece of a busy user's likes meets all likes of that user.
    pieces = F.ceil(F.col("likes") / F.lit(piece_likes)).cast("int")
    many = rows.where(busy).join(reached, "place_id", "left").withColumn("pieces", pieces)
    many = many.withColumn("reached", F.coalesce("reached", F.lit(0.0)))
    side = ["place_id", "n", "from_busy", "from_others", "reached"]
    left = many.select("user_id", F.pmod(F.hash("place_id"), "pieces").alias("piece"), F.struct(*side).alias("x"))
    right = many.select("user_id", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.struct(*side).alias("y"))
    at_most = F.least("x.from_busy", "y.from_busy") + F.least("x.from_others", "y.from_others")
    could_be_listed = (_closeness(at_most, F.col("y.n")) >= F.col("x.reached")) | (
        _closeness(at_most, F.col("x.n")) >= F.col("y.reached")
    )
    less_liked = F.struct("x.n", "x.place_id") < F.struct("y.n", "y.place_id")
    met = left.join(right, ["user_id", "piece"]).where(less_liked & could_be_listed)
    met = met.groupBy("user_id", "piece", F.col("x.place_id").alias("a")).agg(F.collect_list("y.place_id").alias("others"))

    pairs = _both_ways(counted_pairs(few.unionByName(met.select("a", "others")), min_common, n_pairs))
    pairs = pairs.join(sizes, "b").withColumn("closeness", closeness)
    order = [F.desc("closeness"), F.desc("common"), F.col("b").asc()]
    position = F.row_number().over(Window.partitionBy("a").orderBy(*order))
    listed = pairs.withColumn("position", position).where(F.col("position") <= F.lit(n))
    return listed.join(totals.select(F.col("place_id").alias("a"), F.col("n").alias("n_a")), "a").select(
        F.col("a").alias("place_id"),
        "position",
        F.col("b").alias("other_place_id"),
        "common",
        (F.col("common") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): all pairs of all users.

from placecraft.operators.ratings import VALID_RATINGS_CTE as _VALID

CO_RATED_PLACES_SQL = "WITH " + _VALID + """,
liked AS (SELECT user_id, place_id FROM valid GROUP BY user_id, place_id HAVING avg(rating) >= 4),
sizes AS (SELECT place_id, count(*) AS n FROM liked GROUP BY place_id),
pairs AS (
  SELECT a.place_id, b.place_id AS other_place_id, count(*) AS common
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.place_id <> b.place_id
  GROUP BY 1, 2 HAVING count(*) >= 2),
ranked AS (
  SELECT p.*, common / sqrt(x.n::DOUBLE * y.n) AS similarity, CAST(row_number() OVER (
    PARTITION BY p.place_id ORDER BY (common * common)::DOUBLE / y.n DESC, common DESC, other_place_id) AS INTEGER) AS position
  FROM pairs p JOIN sizes x ON x.place_id = p.place_id JOIN sizes y ON y.place_id = p.other_place_id)
SELECT place_id, position, other_place_id, common, similarity FROM ranked WHERE position <= 10
"""
