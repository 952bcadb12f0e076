"""Content-based recommendation: places alike by tags, and first lists for users without ratings.

Both work on classes instead of pairs.  Places with the same tags are equally
similar to any other place, and users with the same home and preferences get
the same list.  Within a class only the best few places can ever be listed, so
candidates are short lists per class and no pair of places is formed that an
earlier one rules out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.operators.ratings import preference_lists


def _rated_places(places: DataFrame, valid: DataFrame) -> DataFrame:
    counts = valid.groupBy(F.col("place_id").alias("_rated")).agg(F.count(F.lit(1)).alias("ratings"))
    joined = places.join(counts, places["place_id"] == counts["_rated"], "left").drop("_rated")
    return joined.withColumn("ratings", F.coalesce("ratings", F.lit(0)))


def _best(df: DataFrame, keys: list[str], n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows of each group; every task passes on at most ``n`` of a group."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= F.lit(n)).drop("_rank")


def _scope(fields: list[str]) -> Column:
    """A name for the values of ``fields``; a null value is left out, like a field that isn't given."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}) if fields else F.lit("{}")


def similar_places(places: DataFrame, valid: DataFrame, n: int = 10) -> DataFrame:
    """Each place's ``n`` most similar places: common tags over all distinct tags of both.

    Equal similarities go by same district first, then more valid ratings,
    then the smaller id.  Places without tags are similar to none.
    """
    tags = F.sort_array(F.array_distinct(F.filter("tags", lambda t: t.isNotNull() & (t != ""))))
    rated = _rated_places(places.select("place_id", "district", tags.alias("tags")), valid).where(F.size("tags") > 0)
    rated = rated.checkpoint()
    by_rating = [F.desc("ratings"), F.col("place_id").asc()]

    # Pairs of tag sets that share a tag, as far down as n places (and the place itself) can come from.
    sets = rated.groupBy("tags").agg(F.count(F.lit(1)).alias("size"))
    mine = sets.select(F.col("tags").alias("own"), F.explode("tags").alias("tag"))
    theirs = sets.select("tags", "size", F.explode("tags").alias("tag"))
    common = mine.join(theirs, "tag").groupBy("own", "tags", "size").agg(F.count(F.lit(1)).alias("both"))
    alike = common.withColumn("similarity", F.col("both") / (F.size("own") + F.size("tags") - F.col("both")))
    closer = Window.partitionBy("own").orderBy(F.desc("similarity")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("own", "similarity")
    alike = alike.withColumn("_before", F.sum("size").over(closer) - F.sum("size").over(level))
    alike = alike.where(F.col("_before") <= F.lit(n)).select("own", "tags", "similarity")

    listed = ["place_id", "ratings", "tags", "district"]
    near = _best(rated, ["tags", "district"], n + 1, by_rating).select(*listed)
    anywhere = _best(rated, ["tags"], n + 1, by_rating).select(*listed)
    seekers = rated.select(F.col("tags").alias("own"), F.col("district").alias("home")).distinct()
    asked = seekers.join(alike, "own")
    near = near.withColumnRenamed("tags", "_tags")
    at_home = asked.join(near, (F.col("tags") == F.col("_tags")) & F.col("home").eqNullSafe(F.col("district"))).drop("_tags")
    candidates = at_home.unionByName(asked.join(anywhere, "tags")).dropDuplicates(["own", "home", "place_id"])
    same = F.coalesce(F.col("home") == F.col("district"), F.lit(False))
    order = [F.desc("similarity"), F.desc("_same"), *by_rating]
    best = _best(candidates.withColumn("_same", same), ["own", "home"], n + 1, order)
    entry = F.struct((-F.col("similarity")).alias("s"), (~F.col("_same")).alias("d"), (-F.col("ratings")).alias("r"), F.col("place_id").alias("id"))
    lists = best.groupBy("own", "home").agg(F.sort_array(F.collect_list(entry)).alias("_list"))

    found = rated.join(lists, (rated["tags"] == lists["own"]) & rated["district"].eqNullSafe(lists["home"]))
    others = F.slice(F.filter("_list", lambda x: x["id"] != F.col("place_id")), 1, n)
    return found.select("place_id", F.posexplode(others).alias("_at", "_other")).select(
        "place_id",
        (F.col("_at") + 1).cast("int").alias("position"),
        F.col("_other.id").alias("similar_place_id"),
        (-F.col("_other.s")).alias("similarity"),
    )


def recommend_for_new_users(users: DataFrame, valid: DataFrame, places: DataFrame, n: int = 10) -> DataFrame:
    """``n`` places for every user without a valid rating, by affinity weight, then ratings, then id.

    ``valid`` are the valid ratings.  Missing preferences or districts match
    nothing.
    """
    fresh = preference_lists(users).join(valid.select("user_id").distinct(), "user_id", "left_anti")
    wanted = F.sort_array(F.array_distinct(F.coalesce("prefs", F.array().cast("array<string>"))))
    fresh = fresh.select("user_id", F.col("home_district").alias("home"), wanted.alias("prefs"))
    fresh = fresh.withColumn("profile", F.to_json(F.struct("home", "prefs")))

    order = [F.desc("ratings"), F.col("place_id").asc()]
    rated = _rated_places(places.select("place_id", "name", "type", "district", "grade"), valid)
    rated = rated.withColumn("_top", F.coalesce(F.col("grade") == "A", F.lit(False))).drop("grade").checkpoint()
    # A place can only be listed if it is among the best of its grade, either everywhere or in the user's home
    # district, and either of all types or of one the user prefers: any place before it there weighs as much.
    scopes = [["district", "type"], ["district"], ["type"], []]
    best = reduce(DataFrame.unionByName, [
        _best(rated.where(F.forall(F.array(*s).cast("array<string>"), lambda x: x.isNotNull())), [*s, "_top"], n, order)
        .withColumn("scope", _scope(s))
        for s in scopes
    ])
    profiles = fresh.select("profile", "home", "prefs").dropDuplicates(["profile"])
    asked = profiles.withColumn("district", F.explode(F.array_distinct(F.array("home", F.lit(None)))))
    asked = asked.withColumn("type", F.explode(F.array_append("prefs", F.lit(None).cast("string"))))
    asked = asked.select("profile", "home", "prefs", _scope(["district", "type"]).alias("scope"))
    candidates = asked.join(best, "scope").dropDuplicates(["profile", "place_id"])
    weight = (
        F.lit(1)
        + F.when(F.array_contains("prefs", F.col("type")), F.lit(3)).otherwise(F.lit(0))
        + F.when(F.col("district") == F.col("home"), F.lit(2)).otherwise(F.lit(0))
        + F.when(F.col("_top"), F.lit(1)).otherwise(F.lit(0))
    )
    position = F.row_number().over(Window.partitionBy("profile").orderBy(F.desc("weight"), *order))
    lists = candidates.withColumn("weight", weight).withColumn("position", position).where(F.col("position") <= F.lit(n))
    lists = lists.select("profile", "position", "place_id", "name", "type", "district", "weight", "ratings")
    return fresh.select("user_id", "profile").join(lists, "profile").drop("profile")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the lists of new users: every such user against every place.

from placecraft.operators.catalogue import CLEAN_PLACES_CTES as _PLACES
from placecraft.operators.ratings import VALID_RATINGS_CTE as _VALID

NEW_USER_RECOMMENDATIONS_SQL = "WITH " + _PLACES + ", " + _VALID + """,
fresh AS (SELECT user_id, home_district, string_split(preferred_types, '|') AS prefs FROM users
          WHERE user_id NOT IN (SELECT user_id FROM valid)),
rated AS (SELECT place_id, count(*) AS ratings FROM valid GROUP BY place_id),
scored AS (
  SELECT u.user_id, p.place_id, p.name, p.type, p.district, coalesce(r.ratings, 0) AS ratings,
         CAST(1 + CASE WHEN p.type <> '' AND list_contains(u.prefs, p.type) THEN 3 ELSE 0 END
                + CASE WHEN p.district = u.home_district THEN 2 ELSE 0 END
                + CASE WHEN p.grade = 'A' THEN 1 ELSE 0 END AS INTEGER) AS weight
  FROM fresh u CROSS JOIN places p LEFT JOIN rated r ON r.place_id = p.place_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, ratings DESC, place_id) AS INTEGER) AS position
  FROM scored)
SELECT user_id, position, place_id, name, type, district, weight, ratings FROM ranked WHERE position <= 10
"""
