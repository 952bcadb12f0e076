"""Rating-table jobs: validation, de-duplication and per-place / per-user profiles.

The ratings table is the largest input and is skewed: one place receives a
tenth of all rows and user activity is heavy-tailed.  Every profile here
aggregates partially on the map side before any shuffle or join, so a hot
key costs one row per task, and joins to dimension tables happen after the
ratings have been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.functions.ratings import invalid_reason, is_valid, utc_day
from placecraft.operators.numbering import number_rows

RATING_COLUMNS = ["user_id", "place_id", "rating", "rated_at", "received_at"]
#: Ratings that one task frees of copies.
ROWS_PER_TASK = 1_000_000


def quarantine_ratings(ratings: DataFrame) -> DataFrame:
    """Every unusable row (copies kept) with all its columns and the first failing check."""
    return ratings.select(
        *RATING_COLUMNS, invalid_reason(F.col("place_id"), F.col("rating")).alias("reason")
    ).where(F.col("reason").isNotNull())


def dedupe_rating_events(ratings: DataFrame) -> DataFrame:
    """One row per distinct ratings row (all five columns; NULL = NULL, NaN = NaN) with its copies."""
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def checked_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that pass every rating check, copies included: enough for distinct values and bounds, and no shuffle."""
    return ratings.where(is_valid(F.col("place_id"), F.col("rating"))).select(*RATING_COLUMNS)


def dealt_by(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """``rows`` hash-partitioned by ``keys``, with more tasks the more rows there are, so that no task grows with the table."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rows that pass every rating check (re-delivered copies once).

    The rows are hash-partitioned by (place, user) before the de-duplication,
    which that partitioning already satisfies; every later aggregate over
    (user, place) pairs then runs without another shuffle, and the hot place
    is spread over its raters.  Counting a stored table reads no rows.
    """
    return dealt_by(checked_ratings(ratings), ["place_id", "user_id"], ratings.count()).dropDuplicates()


def user_preference_rows(users: DataFrame) -> DataFrame:
    """One row per user and non-empty ``|``-separated preferred type, numbered in written order."""
    kept = F.filter(F.split(F.col("preferred_types"), r"\|"), lambda t: t != F.lit(""))
    return users.select("user_id", F.posexplode(kept).alias("pos", "type")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), "type"
    )


def pack_preferences(prefs) -> "F.Column":
    """The ``|``-separated text form of a preference array (the inverse of the split above)."""
    return F.array_join(prefs, "|")


def preference_lists(users: DataFrame) -> DataFrame:
    """``user_id``, ``home_district`` and the non-empty preferred types as an array."""
    return users.select(
        "user_id",
        "home_district",
        F.filter(F.split(F.col("preferred_types"), r"\|"), lambda t: t != F.lit("")).alias("prefs"),
    )


def place_rating_summary(valid: DataFrame, places: DataFrame) -> DataFrame:
    """Per rated place: rows, distinct raters and mean rating, with catalogue details."""
    stats = valid.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
    )
    details = places.select(F.col("place_id").cast("long").alias("place_id"), "name", "type", "district")
    return stats.join(details, "place_id", "left").select(
        "place_id", "name", "type", "district", "ratings", "raters", "mean_rating"
    )


def rater_activity(valid: DataFrame, users: DataFrame) -> DataFrame:
    """Per rating user: rows, distinct places, first and last rating time, and whether known."""
    stats = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("place_id").alias("places"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    known = users.select("user_id", F.lit(True).alias("_known")).distinct()
    return stats.join(known, "user_id", "left").select(
        "user_id", "ratings", "places", "first_rated_at", "last_rated_at",
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def orphan_ratings(valid: DataFrame, users: DataFrame, n_places: int) -> DataFrame:
    """Valid rows whose user is unknown or whose place id is outside the catalogue's 1..N.

    Cleaned place ids are gap-free, so catalogue membership is a range test
    and needs no join against the catalogue.
    """
    known = users.select("user_id", F.lit(True).alias("_known")).distinct()
    in_catalogue = F.col("place_id").between(F.lit(1), F.lit(n_places))
    unknown_user = F.col("_known").isNull()
    reason = (
        F.when(unknown_user & ~in_catalogue, F.lit("unknown_both"))
        .when(unknown_user, F.lit("unknown_user"))
        .when(~in_catalogue, F.lit("unknown_place"))
    )
    return (
        valid.join(known, "user_id", "left")
        .select(*RATING_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def late_rating_report(ratings: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: rows, late rows, greatest lateness of late rows, skewed-clock rows."""
    lateness_us = F.unix_micros("received_at") - F.unix_micros("rated_at")
    late = lateness_us > F.lit(threshold_seconds * 1_000_000)
    return ratings.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor(lateness_us / F.lit(1_000_000)))).cast("long").alias("max_lateness_seconds"),
        F.count_if(F.col("rated_at") > F.col("received_at")).alias("skewed_rows"),
    )


def rating_sessions(valid: DataFrame, gap_seconds: int = 1800, n_rows: int | None = None) -> DataFrame:
    """Split each user's ratings into sessions broken by more than ``gap_seconds`` of inactivity.

    Time is cut into buckets as long as the gap.  Two ratings in one bucket
    are less than a gap apart, so only a bucket's first rating can start a
    session, and it does exactly when the previous bucket is empty or ended
    more than a gap earlier.  Everything therefore works on partial
    aggregates per (user, place, bucket) and per (user, bucket); the only
    window over all of a user's time runs over bucket summaries (at most one
    per bucket of time), never over rating rows, so a user or a burst holding
    a large share of all rows collapses on the map side.

    A place that a user rated in several buckets counts once in a session.
    Each bucket therefore carries, for its places rated before, the bucket of
    the time before; those inside the session are taken off its places.

    ``n_rows``, about the number of ratings, sets how many tasks share the
    users; without it the session's own number of shuffle partitions does.
    """
    from pyspark.sql import Window

    gap_us = gap_seconds * 1_000_000
    rows = valid.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull()).select(
        "user_id", "place_id", F.unix_micros("rated_at").alias("t")
    ).withColumn("b", F.floor(F.col("t") / F.lit(gap_us)))
    per_place = rows.groupBy("user_id", "place_id", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("t_min"), F.max("t").alias("t_max")
    )
    rated_before = F.lag("b").over(Window.partitionBy("place_id", "user_id").orderBy("b"))
    buckets = per_place.withColumn("before", rated_before).groupBy("user_id", "b").agg(
        F.min("t_min").alias("b_min"),
        F.max("t_max").alias("b_max"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("places"),
        F.collect_list("before").alias("before"),
    )
    if n_rows is not None:
        buckets = dealt_by(buckets, ["user_id"], n_rows)
    in_time = Window.partitionBy("user_id").orderBy("b")
    previous = F.lag("b_max").over(in_time)
    starts = buckets.withColumn("_start", previous.isNull() | (F.col("b_min") - previous > F.lit(gap_us)))
    opened = F.last(F.when(F.col("_start"), F.struct("b", "b_min")), ignorenulls=True)
    dealt = starts.withColumn("_opened", opened.over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    counted_already = F.size(F.filter("before", lambda b: b >= F.col("_opened.b")))
    return (
        dealt.groupBy("user_id", F.col("_opened.b_min").alias("_session"))
        .agg(
            F.max("b_max").alias("_end"),
            F.sum("n").alias("ratings"),
            F.sum(F.col("places") - counted_already).alias("places"),
        )
        .select(
            "user_id",
            F.timestamp_micros("_session").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            F.col("ratings").cast("long").alias("ratings"),
            "places",
        )
    )


def weekly_rating_windows(valid: DataFrame, days: int = 7) -> DataFrame:
    """Sliding ``days``-day windows starting every UTC midnight: rows and mean per place.

    Rows are first reduced to one (place, day) summary, and only the
    summaries are fanned out to the windows that contain their day.
    """
    daily = valid.where(F.col("rated_at").isNotNull()).groupBy(
        "place_id", utc_day(F.col("rated_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    fanned = daily.select(
        "place_id", "n", "s", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "day"
    ).select("place_id", "n", "s", F.date_sub("day", F.col("k")).alias("window_start"))
    return fanned.groupBy("place_id", "window_start").agg(
        F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )


def approx_distinct_raters(checked: DataFrame, lg_size: int = 12) -> DataFrame:
    """Distinct raters per place, estimated by one HyperLogLog sketch of 2**``lg_size`` registers each.

    Copies of a rating do not change a sketch, so the rows need no
    de-duplication, and only sketches are shuffled.  Small counts are exact;
    the relative error of large ones is about 1.6% at the default size.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_size)))
    return checked.groupBy("place_id").agg(sketch.cast("long").alias("raters_estimate"))


def rating_quantiles(valid: DataFrame, places: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile rating per cleaned type.

    Valid ratings lie on a nine-value half-star grid, so each (place, value)
    pair is counted first and the quantiles are read off the per-type value
    histogram: the answer is exact, and the hot place costs one row per
    rating value per task.
    """
    from pyspark.sql import Window

    hist = valid.groupBy("place_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    types = places.select(F.col("place_id").cast("long").alias("place_id"), "type")
    by_type = hist.join(types, "place_id").groupBy("type", "rating").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("type").orderBy("rating")
    cum = by_type.select(
        "type", "rating", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy("type")).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("rating"))).alias(f"p{int(round(q * 100))}")
        for q in quantiles
    ]
    return cum.groupBy("type").agg(F.max("total").cast("long").alias("ratings"), *picks)


def popular_places(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Places with at least ``share`` of all valid rows, with their row counts.

    Counting is exact: partial aggregation keeps one row per place per task,
    so the hot place costs nothing extra; the total is a one-row aggregate.
    """
    counts = valid.groupBy("place_id").agg(F.count(F.lit(1)).alias("estimated_ratings"))
    total = counts.agg(F.sum("estimated_ratings").alias("_total"))
    return counts.crossJoin(total).where(
        F.col("estimated_ratings") >= F.lit(share) * F.col("_total")
    ).select("place_id", "estimated_ratings")


def raters(valid: DataFrame) -> DataFrame:
    """Distinct users with at least one valid rating (the users who get recommendations)."""
    return valid.select("user_id").distinct()


def list_recommended_users(valid: DataFrame) -> DataFrame:
    """Users with recommendations, numbered 1.. in ascending id order."""
    numbered = number_rows(raters(valid), [F.col("user_id").asc()], id_col="position", id_type="long")
    return numbered.select("position", "user_id")


def lookup_outcomes(lookups: DataFrame, valid: DataFrame) -> DataFrame:
    """Lookups per UTC day that found recommendations, found none, or named no user.

    Lookups are counted by user and day first, so a user asked for very often
    is one row a day when the users with recommendations are joined.
    """
    asked = lookups.groupBy("user_id", utc_day(F.col("requested_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    joined = asked.join(raters(valid).withColumn("_has", F.lit(True)), "user_id", "left")

    def total(which) -> F.Column:
        return F.sum(F.when(which, F.col("n")).otherwise(F.lit(0)))

    named = F.col("user_id").isNotNull()
    return joined.groupBy("day").agg(
        F.sum("n").alias("lookups"),
        total(F.col("_has").isNotNull()).alias("found"),
        total(named & F.col("_has").isNull()).alias("not_found"),
        total(~named).alias("no_user"),
    )


def _weighted_pairs(pairs: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    prefs = preference_lists(users)
    attrs = places.select(F.col("place_id").cast("long").alias("place_id"), "type", "district", "grade")
    # Tables of users and places are hashed, so that no task has to sort the far more numerous pairs.
    joined = pairs.join(prefs.hint("shuffle_hash"), "user_id").join(attrs.hint("shuffle_hash"), "place_id")
    weight = (
        F.lit(1)
        + F.when(F.coalesce(F.array_contains("prefs", F.col("type")), F.lit(False)), F.lit(3)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("district") == F.col("home_district"), F.lit(False)), F.lit(2)).otherwise(F.lit(0))
        + F.when(F.coalesce(F.col("grade") == F.lit("A"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    )
    return joined.withColumn("weight", weight.cast("int"))


def affinity_weights(valid: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """Weight 1..7 of every distinct rated (user, place) pair with a known user and place."""
    pairs = valid.select("user_id", "place_id").distinct()
    return _weighted_pairs(pairs, users, places).select("user_id", "place_id", "weight")


def rating_by_affinity(valid: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """Rows and mean rating per affinity weight, over valid rows with known user and place."""
    pairs = valid.groupBy("user_id", "place_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    weighted = _weighted_pairs(pairs, users, places)
    return weighted.groupBy("weight").agg(
        F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )


def type_rating_summary(valid: DataFrame, places: DataFrame) -> DataFrame:
    """Per cleaned place type (NULL its own group): rated places, rows, raters and mean rating.

    Rows are first reduced to (place, user) pairs on the partitioning the
    valid ratings already have, so the hot place reaches the join as one row
    per rater, not one per rating.
    """
    pairs = valid.groupBy("place_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    types = places.select(F.col("place_id").cast("long").alias("place_id"), "type")
    typed = pairs.join(types, "place_id")
    return typed.groupBy("type").agg(
        F.count_distinct("place_id").alias("places"),
        F.sum("n").alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def district_top_places(valid: DataFrame, places: DataFrame, top_n: int = 5, min_ratings: int = 5) -> DataFrame:
    """Each district's ``top_n`` places by mean rating among places with at least ``min_ratings`` rows.

    Ties go to the place with more ratings, then the smaller id.  The
    per-district limit runs partially in every task before the shuffle, so
    the district that holds most places sends only ``top_n`` rows per task.
    """
    from pyspark.sql import Window

    stats = valid.groupBy("place_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    details = places.select(F.col("place_id").cast("long").alias("place_id"), "name", "district")
    rated = stats.where(F.col("ratings") >= F.lit(min_ratings)).join(details, "place_id")
    w = Window.partitionBy("district").orderBy(F.desc("mean_rating"), F.desc("ratings"), F.asc("place_id"))
    return (
        rated.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(top_n))
        .select("district", F.col("position").cast("int").alias("position"), "place_id", "name", "ratings", "mean_rating")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

from placecraft.operators.catalogue import CLEAN_PLACES_CTES as _PLACES

_REASON_SQL = """CASE WHEN place_id IS NULL THEN 'missing_place' WHEN rating IS NULL THEN 'missing_rating'
  WHEN isnan(rating) THEN 'not_a_number' WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
  WHEN rating * 2 <> floor(rating * 2) THEN 'off_grid' END"""

# Distinct rows that pass every check.
VALID_RATINGS_CTE = f"""valid AS (
  SELECT DISTINCT user_id, place_id, rating, rated_at, received_at FROM ratings WHERE ({_REASON_SQL}) IS NULL)"""

QUARANTINED_RATINGS_SQL = f"""
SELECT * FROM (SELECT user_id, place_id, rating, rated_at, received_at, {_REASON_SQL} AS reason FROM ratings)
WHERE reason IS NOT NULL
"""

RATING_EVENT_COPIES_SQL = """
SELECT user_id, place_id, rating, rated_at, received_at, count(*) AS copies
FROM ratings GROUP BY user_id, place_id, rating, rated_at, received_at
"""

USER_PREFERENCE_ROWS_SQL = """
SELECT user_id, CAST(generate_subscripts(prefs, 1) AS INTEGER) AS position, unnest(prefs) AS type
FROM (SELECT user_id, list_filter(string_split(preferred_types, '|'), lambda x: x <> '') AS prefs
      FROM users WHERE preferred_types IS NOT NULL)
"""

PLACE_RATING_SUMMARY_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """
SELECT s.place_id, p.name, p.type, p.district, s.ratings, s.raters, s.mean_rating
FROM (SELECT place_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
      FROM valid GROUP BY place_id) s
LEFT JOIN places p ON p.place_id = s.place_id
"""

RATER_ACTIVITY_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, count(*) AS ratings, count(DISTINCT place_id) AS places,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       user_id IN (SELECT user_id FROM users) AS known
FROM valid GROUP BY user_id
"""

ORPHAN_RATINGS_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """
SELECT * FROM (
  SELECT v.*, CASE
      WHEN v.user_id NOT IN (SELECT user_id FROM users) AND v.place_id NOT IN (SELECT place_id FROM places) THEN 'unknown_both'
      WHEN v.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
      WHEN v.place_id NOT IN (SELECT place_id FROM places) THEN 'unknown_place' END AS reason
  FROM valid v)
WHERE reason IS NOT NULL
"""

LATE_RATING_REPORT_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us(rated_at)) / 1000000))
            FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS BIGINT) AS max_lateness_seconds,
       count(*) FILTER (WHERE rated_at > received_at) AS skewed_rows
FROM ratings GROUP BY 1
"""

RATING_SESSIONS_SQL = "WITH " + VALID_RATINGS_CTE + """,
r AS (SELECT user_id, place_id, rated_at,
             CASE WHEN lag(rated_at) OVER w IS NULL OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
      FROM valid WHERE rated_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY rated_at, start DESC ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS ratings,
       count(DISTINCT place_id) AS places
FROM s GROUP BY user_id, sid
"""

WEEKLY_RATING_WINDOWS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT place_id, window_start, count(*) AS ratings, avg(rating) AS mean_rating FROM (
  SELECT place_id, rating, CAST(timezone('UTC', rated_at) AS DATE) - CAST(k AS INTEGER) AS window_start
  FROM valid, range(0, 7) t(k) WHERE rated_at IS NOT NULL)
GROUP BY place_id, window_start
"""

RECOMMENDED_USERS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT row_number() OVER (ORDER BY user_id) AS position, user_id FROM (SELECT DISTINCT user_id FROM valid)
"""

LOOKUP_OUTCOMES_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS lookups,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM valid)) AS found,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM valid)) AS not_found,
       count(*) FILTER (WHERE user_id IS NULL) AS no_user
FROM lookups GROUP BY 1
"""

_WEIGHTED_SQL = """
SELECT v.*, CAST(1 + CASE WHEN list_contains(list_filter(string_split(u.preferred_types, '|'), lambda x: x <> ''), p.type) THEN 3 ELSE 0 END
                 + CASE WHEN p.district = u.home_district THEN 2 ELSE 0 END
                 + CASE WHEN p.grade = 'A' THEN 1 ELSE 0 END AS INTEGER) AS weight
FROM {source} v JOIN users u ON u.user_id = v.user_id JOIN places p ON p.place_id = v.place_id
"""

AFFINITY_WEIGHTS_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """,
pairs AS (SELECT DISTINCT user_id, place_id FROM valid)
SELECT user_id, place_id, weight FROM (""" + _WEIGHTED_SQL.format(source="pairs") + ")"

RATING_BY_AFFINITY_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """
SELECT weight, count(*) AS ratings, avg(rating) AS mean_rating FROM (""" + _WEIGHTED_SQL.format(source="valid") + ") GROUP BY weight"


POPULAR_PLACES_EXACT_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT place_id, count(*) AS estimated_ratings FROM valid GROUP BY place_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)
"""

TYPE_RATING_SUMMARY_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """
SELECT p.type, count(DISTINCT v.place_id) AS places, count(*) AS ratings, count(DISTINCT v.user_id) AS raters,
       avg(v.rating) AS mean_rating
FROM valid v JOIN places p ON p.place_id = v.place_id
GROUP BY p.type
"""

DISTRICT_TOP_PLACES_SQL = "WITH " + _PLACES + ", " + VALID_RATINGS_CTE + """
SELECT * FROM (
  SELECT p.district, CAST(row_number() OVER (PARTITION BY p.district ORDER BY s.mean_rating DESC, s.ratings DESC, s.place_id)
                          AS INTEGER) AS position,
         s.place_id, p.name, s.ratings, s.mean_rating
  FROM (SELECT place_id, count(*) AS ratings, avg(rating) AS mean_rating FROM valid GROUP BY place_id HAVING count(*) >= 5) s
  JOIN places p ON p.place_id = s.place_id)
WHERE position <= 5
"""
