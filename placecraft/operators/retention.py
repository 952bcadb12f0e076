"""How many users rate, and how many come back, in any span of months.

Distinct users of two months can't be added up, so the summary counts steps
instead.  A user who rated in some months takes one step into each of them,
from the month before it in which they rated, and on to the next.  Within a
span every rater has exactly one step that enters it, and a rater returns if
that step's next month lies in the span too.  Sums of steps therefore answer
every span exactly, and there are never more kinds of steps than triples of
months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placecraft.functions.ratings import utc_day

STEPS = "month date, previous_month date, next_month date, users long"


def monthly_steps(checked: DataFrame) -> DataFrame:
    """Users by a month in which they rated and the months before and after it in which they did.

    ``checked`` may hold copies of a rating.  The months beside a user's first
    and last are null.  Ratings without a time of rating don't count.
    """
    month = F.trunc(utc_day(F.col("rated_at")), "month")
    active = checked.where(F.col("rated_at").isNotNull()).select("user_id", month.alias("month")).distinct()
    own = Window.partitionBy("user_id").orderBy("month")
    steps = active.select(
        "month", F.lag("month").over(own).alias("previous_month"), F.lead("month").over(own).alias("next_month")
    )
    return steps.groupBy("month", "previous_month", "next_month").agg(F.count(F.lit(1)).alias("users"))


def retention(steps: DataFrame) -> DataFrame:
    """Raters and returning raters of every span of months, from :func:`monthly_steps` alone.

    Only months with a rating count as months.
    """
    # At most one value for each month of the calendar.
    months = [r.month for r in steps.select("month").distinct().orderBy("month").collect()]
    known = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    # A step enters all spans that start after its previous month, up to its own.
    enters = F.filter(known, lambda m: (m <= F.col("month")) & F.coalesce(m > F.col("previous_month"), F.lit(True)))
    entered = steps.withColumn("first_month", F.explode(enters))
    none = F.lit(0).cast("long")
    raters = entered.select("first_month", F.col("month").alias("last_month"), F.col("users").alias("raters"), none.alias("returning"))
    returning = entered.where(F.col("next_month").isNotNull()).select(
        "first_month", F.col("next_month").alias("last_month"), none.alias("raters"), F.col("users").alias("returning")
    )
    spans = steps.select(F.col("month").alias("first_month")).distinct().select(
        "first_month",
        F.explode(F.filter(known, lambda m: m >= F.col("first_month"))).alias("last_month"),
        none.alias("raters"),
        none.alias("returning"),
    )
    added = raters.unionByName(returning).unionByName(spans).groupBy("first_month", "last_month").agg(
        F.sum("raters").alias("raters"), F.sum("returning").alias("returning")
    )
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    return added.select(
        "first_month", "last_month", F.sum("raters").over(so_far).alias("raters"), F.sum("returning").over(so_far).alias("returning")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): distinct users counted anew for every span.

from placecraft.operators.ratings import VALID_RATINGS_CTE as _VALID

RATER_RETENTION_SQL = "WITH " + _VALID + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month
           FROM valid WHERE rated_at IS NOT NULL),
months AS (SELECT DISTINCT month FROM active),
spans AS (SELECT f.month AS first_month, l.month AS last_month FROM months f JOIN months l ON f.month <= l.month),
users_in_span AS (
  SELECT first_month, last_month, user_id, count(*) AS months
  FROM spans JOIN active ON month BETWEEN first_month AND last_month GROUP BY ALL)
SELECT first_month, last_month, count(*) AS raters, count(*) FILTER (WHERE months > 1) AS returning
FROM users_in_span GROUP BY ALL
"""
