"""Places whose rating level changed lastingly, and when.

A place's ratings are split at the moment that leaves the least squared error
around the means of both sides.  Counts and sums up to each moment give the
error of every split, and they are added up in two steps, over the hours of a
place and inside each hour.  No task therefore sorts all ratings of a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placecraft.operators.ratings import dealt_by

_HOUR_US = 3_600_000_000


def rating_shifts(checked: DataFrame, at_least: int = 10, errors_apart: float = 3.0) -> DataFrame:
    """One row per place whose mean rating before a moment differs clearly from the mean from then on.

    ``checked`` may hold copies of a rating; they count once.  Ratings without
    a time of rating don't count.  Both sides hold ``at_least`` ratings, and
    their means lie ``errors_apart`` standard errors apart or more.  Of splits
    with equal errors the earliest is taken.

    Valid ratings are multiples of a half, so their sums are exact in doubles.
    """
    hour = F.floor(F.unix_micros("rated_at") / F.lit(_HOUR_US)).alias("hour")
    # One shuffle serves the removal of copies, all sums and the order inside an hour.
    rows = checked.select("*", hour).where(F.col("hour").isNotNull())
    rows = dealt_by(rows, ["place_id", "hour"], checked.count()).dropDuplicates()
    rating = F.col("rating")
    moments = rows.groupBy("place_id", "hour", "rated_at").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(rating).alias("s"), F.sum(rating * rating).alias("q")
    )

    whole = Window.partitionBy("place_id")
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("place_id", "hour").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
    hours = hours.select(
        "place_id",
        "hour",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_earlier") for c in ("n", "s")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "s", "q")],
    ).where(F.col("n_all") >= F.lit(2 * at_least))

    inside = Window.partitionBy("place_id", "hour").orderBy("rated_at").rowsBetween(Window.unboundedPreceding, -1)
    splits = moments.join(hours, ["place_id", "hour"]).select(
        "place_id",
        "rated_at",
        "n_all",
        "s_all",
        "q_all",
        *[(F.col(f"{c}_earlier") + F.coalesce(F.sum(c).over(inside), F.lit(0.0))).alias(f"{c}_before") for c in ("n", "s")],
    )
    n, before = F.col("n_all"), F.col("n_before")
    after = n - before
    # gap^2 / (n * before * after) is what the split takes off the error; the rest is written without divisions.
    gap = F.col("s_before") * n - F.col("s_all") * before
    spread = (n * F.col("q_all") - F.col("s_all") * F.col("s_all")) * before * after
    limit = F.lit(errors_apart * errors_apart)
    clear = (gap != 0) & ((n - F.lit(2.0) + limit) * gap * gap >= limit * spread)
    kept = splits.where((before >= F.lit(at_least)) & (after >= F.lit(at_least)) & clear)
    found = kept.select("*", (gap * gap / (before * after)).alias("gain"))
    best = Window.partitionBy("place_id").orderBy(F.desc("gain"), "rated_at")
    return found.withColumn("position", F.row_number().over(best)).where("position = 1").select(
        "place_id",
        F.col("rated_at").alias("shifted_at"),
        before.cast("long").alias("ratings_before"),
        (F.col("s_before") / before).alias("mean_before"),
        after.cast("long").alias("ratings_after"),
        ((F.col("s_all") - F.col("s_before")) / after).alias("mean_after"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every split of every place, in whole numbers of half points.

from placecraft.operators.ratings import VALID_RATINGS_CTE as _VALID

RATING_SHIFTS_SQL = "WITH " + _VALID + """,
moments AS (
  SELECT place_id, rated_at, count(*)::HUGEINT AS n, sum((2 * rating)::INTEGER)::HUGEINT AS s,
         sum(((2 * rating)::INTEGER) ** 2)::HUGEINT AS q
  FROM valid WHERE rated_at IS NOT NULL GROUP BY ALL),
running AS (
  SELECT place_id, rated_at, (sum(n) OVER w - n)::HUGEINT AS n1, (sum(s) OVER w - s)::HUGEINT AS s1,
         (sum(n) OVER p)::HUGEINT AS n, (sum(s) OVER p)::HUGEINT AS s, (sum(q) OVER p)::HUGEINT AS q
  FROM moments WINDOW w AS (PARTITION BY place_id ORDER BY rated_at), p AS (PARTITION BY place_id)),
splits AS (SELECT *, n - n1 AS n2, s - s1 AS s2, s1 * n - s * n1 AS gap FROM running),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY gap * gap / (n1 * n2)::DOUBLE DESC, rated_at) AS position
  FROM splits WHERE n1 >= 10 AND n2 >= 10)
SELECT place_id, rated_at AS shifted_at, n1::BIGINT AS ratings_before, s1 / 2.0::DOUBLE / n1 AS mean_before,
       n2::BIGINT AS ratings_after, s2 / 2.0::DOUBLE / n2 AS mean_after
FROM ranked WHERE position = 1 AND gap <> 0 AND (n + 7) * gap * gap >= 9 * (n * q - s * s) * n1 * n2
"""
