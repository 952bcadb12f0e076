"""Distributed generation of synthetic users and preference-biased ratings.

Users get a home district drawn uniformly over the distinct districts and
two distinct preferred types; each rating picks a user, then tries up to
eight uniformly drawn places and accepts a candidate with probability
``w / 7`` where ``w`` is its affinity weight.  The work per rating is eight
candidate rows, never users times places, and every draw is a hash of its
coordinates, so the tables do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placecraft.functions.draws import index_below, standard_normal, uniform
from placecraft.operators.numbering import number_rows

ATTEMPTS = 8
MAX_WEIGHT = 7


def _indexed_domain(places: DataFrame, col: str) -> tuple[DataFrame, int]:
    values = places.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(values, [F.col("value").asc()], id_col="idx", start=0, id_type="long", materialize=False)
    return numbered, numbered.count()


def generate_users(places: DataFrame, n_users: int = 300, seed: int = 42) -> DataFrame:
    """Users 1..n_users with a uniform home district and min(2, types) distinct preferred types."""
    spark: SparkSession = places.sparkSession
    districts, n_d = _indexed_domain(places, "district")
    types, n_t = _indexed_domain(places, "type")
    ids = spark.range(1, n_users + 1).select(F.col("id").alias("user_id"))
    first = index_below(n_t, seed, "pref1", F.col("user_id"))
    second_raw = index_below(max(n_t - 1, 1), seed, "pref2", F.col("user_id"))
    drawn = ids.select(
        "user_id",
        index_below(n_d, seed, "home", F.col("user_id")).alias("d_idx"),
        first.alias("t1"),
        F.when(second_raw >= first, second_raw + 1).otherwise(second_raw).alias("t2"),
    )
    d = districts.select(F.col("idx").alias("d_idx"), F.col("value").alias("home_district"))
    t1 = types.select(F.col("idx").alias("t1"), F.col("value").alias("type1"))
    t2 = types.select(F.col("idx").alias("t2"), F.col("value").alias("type2"))
    joined = drawn.join(d, "d_idx", "left").join(t1, "t1", "left").join(t2, "t2", "left")
    if n_t >= 2:
        prefs = F.array("type1", "type2")
    elif n_t == 1:
        prefs = F.array("type1")
    else:
        prefs = F.array().cast("array<string>")
    return joined.select(F.col("user_id").cast("int").alias("user_id"), "home_district", prefs.alias("preferred_types"))


def sample_interactions(
    users: DataFrame, places: DataFrame, n: int = 5000, seed: int = 42
) -> DataFrame:
    """``n`` preference-biased (user, place, weight) picks by bounded rejection sampling.

    ``users`` has ``user_id``, ``home_district`` and ``prefs`` (array of
    types); ``places`` is the cleaned catalogue with gap-free ids 1..N.
    Returns ``event`` (0..n-1), ``user_id``, ``place_id`` and ``weight``.
    """
    spark: SparkSession = places.sparkSession
    indexed_users = number_rows(
        users.select("user_id", "home_district", "prefs"), [F.col("user_id").asc()], id_col="u_idx", start=0, id_type="long"
    )
    n_users = indexed_users.count()
    n_places = places.count()
    if n_users == 0 or n_places == 0:
        raise ValueError("generating interactions needs at least one user and one place")
    events = spark.range(0, n).select(
        F.col("id").alias("event"), index_below(n_users, seed, "user", F.col("id")).alias("u_idx")
    )
    with_user = events.join(indexed_users, "u_idx").drop("u_idx")
    attempts = with_user.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(ATTEMPTS - 1))).alias("attempt")
    ).withColumn("place_id", (index_below(n_places, seed, "candidate", F.col("event"), F.col("attempt")) + 1).cast("int"))
    attrs = places.select("place_id", "type", "district", "grade")
    weight = (
        F.lit(1)
        + F.when(F.coalesce(F.array_contains("prefs", F.col("type")), F.lit(False)), F.lit(3)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("district") == F.col("home_district"), F.lit(False)), F.lit(2)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("grade") == F.lit("A"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    )
    scored = attempts.join(attrs, "place_id").withColumn("weight", weight.cast("int"))
    accepted = scored.where(
        uniform(seed, "accept", F.col("event"), F.col("attempt")) * F.lit(MAX_WEIGHT) < F.col("weight")
    )
    first = accepted.groupBy("event").agg(F.min(F.struct("attempt", "place_id", "weight")).alias("_first"))
    fallback = with_user.select(
        "event",
        "user_id",
        (index_below(n_places, seed, "fallback", F.col("event")) + 1).cast("int").alias("_fallback"),
    )
    picked = fallback.join(first, "event", "left")
    return picked.select(
        "event",
        "user_id",
        F.coalesce(F.col("_first.place_id"), F.col("_fallback")).alias("place_id"),
        F.coalesce(F.col("_first.weight"), F.lit(1)).cast("int").alias("weight"),
    )


def rating_from_weight(weight: F.Column, noise: F.Column) -> F.Column:
    """``2.5 + 0.4 w + 0.6 z`` rounded to the nearest half star (ties to even), clamped to [1, 5]."""
    raw = F.lit(2.5) + F.lit(0.4) * weight + F.lit(0.6) * noise
    halves = F.bround(raw * F.lit(2.0), 0) / F.lit(2.0)
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), halves)).cast("double")


def generate_ratings(users: DataFrame, places: DataFrame, n_ratings: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``n_ratings`` synthetic ratings biased toward each user's preferences."""
    picks = sample_interactions(users, places, n_ratings, seed)
    return picks.select(
        F.col("user_id").cast("long").alias("user_id"),
        "place_id",
        rating_from_weight(F.col("weight"), standard_normal(seed, "noise", F.col("event"))).alias("rating"),
    )
