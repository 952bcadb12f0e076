"""Merging the listing change feed into the catalogue.

A place is identified by its trimmed ``(name, address)``.  Per key only the
change with the latest ``changed_at`` counts (ties by larger
``change_id``), whatever order the changes arrive in; copies of a change
count once.  The merge state keeps, per key, the version of the change that
produced it, and deleted keys stay as tombstones, so applying the feed in
any batches, or re-applying a batch after a stop, gives the same catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.operators.catalogue import (
    KEY,
    PLACE_COLUMNS,
    assign_place_ids,
    clean_places_unnumbered,
    enrich_places,
    normalize_listings,
)

PAYLOAD = ["type", "grade", "district", "aga_division", "ps_mc_uc", "city", "tags"]
STATE_COLUMNS = KEY + PAYLOAD + ["deleted", "changed_at", "change_id"]


def initial_state(listings: DataFrame) -> DataFrame:
    """Merge state before any change: every cleaned place, unversioned, not deleted."""
    base = clean_places_unnumbered(listings).drop("row_no")
    return base.select(
        *KEY, *PAYLOAD,
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes cleaned like catalogue rows and shaped as merge-state rows (copies once)."""
    unique = changes.dropDuplicates(["change_id"])
    cleaned = enrich_places(normalize_listings(unique))
    return cleaned.select(
        *KEY, *PAYLOAD,
        (F.col("op") == F.lit("delete")).alias("deleted"),
        "changed_at",
        "change_id",
    )


def _version(changed_at: Column, change_id: Column) -> Column:
    # Unversioned (original) rows sort before any change.
    return F.struct(
        changed_at.isNotNull().alias("has"), changed_at.alias("at"), change_id.alias("id")
    )


def _latest_per_key(rows: DataFrame) -> DataFrame:
    payload = [c for c in STATE_COLUMNS if c not in KEY]
    latest = F.max(F.struct(_version(F.col("changed_at"), F.col("change_id")).alias("_v"), *[F.col(c) for c in payload]))
    return rows.groupBy(*KEY).agg(latest.alias("_l")).select(*KEY, *[F.col("_l." + c).alias(c) for c in payload])


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New merge state: per key, the row with the greatest version among state and changes.

    A batch names few keys compared with the catalogue, and only the places
    it names are grouped with their changes; the others pass through.
    Adaptive execution sends the named keys to every task when their measured
    size allows.  The grouping aggregate is partial on the map side, so a key
    changed many times costs one row per task before the shuffle.
    """
    incoming = change_rows(changes).select(*STATE_COLUMNS)
    keys = incoming.select(*KEY).distinct()
    named = keys.withColumnRenamed("name", "_n").withColumnRenamed("address", "_a")
    on = state["name"].eqNullSafe(named["_n"]) & state["address"].eqNullSafe(named["_a"])
    untouched = state.join(named, on, "left_anti").select(*STATE_COLUMNS)
    touched = state.join(named, on, "left_semi").select(*STATE_COLUMNS)
    return untouched.unionByName(_latest_per_key(touched.unionByName(incoming)))


def publish(state: DataFrame) -> DataFrame:
    """The catalogue a merge state describes: live places numbered 1..N in key order."""
    live = state.where(~F.col("deleted")).select(*KEY, *PAYLOAD)
    return assign_place_ids(live).select(*PLACE_COLUMNS)


def apply_listing_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The cleaned catalogue after the whole change feed, renumbered."""
    return publish(merge_changes(initial_state(listings), changes))


def catalogue_as_of(listings: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The cleaned catalogue as it stood at ``as_of``: only changes made up to then count."""
    upto = changes.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    return apply_listing_changes(listings, upto)


def place_history(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every place with the time it began and ended (NULL: from the start, still current).

    Changes apply by ``changed_at``; of those at one time the largest
    ``change_id`` counts.  A change that alters nothing starts no version.
    """
    events = initial_state(listings).unionByName(change_rows(changes))
    by_key = Window.partitionBy(*KEY).orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    later = F.lead("changed_at").over(by_key)
    events = events.withColumn("_later", later).where(~F.coalesce(F.col("_later") == F.col("changed_at"), F.lit(False)))
    fields = F.struct("type", "grade", "district", "aga_division", "ps_mc_uc")
    # An event without effect has the current version's values, so comparing neighbours is enough.
    before = F.lag(F.when(~F.col("deleted"), fields)).over(by_key)
    steps = events.withColumn("_starts", ~F.col("deleted") & ~before.eqNullSafe(fields))
    turn = F.when(F.col("deleted") | F.col("_starts"), F.col("changed_at"))
    ahead = by_key.rowsBetween(1, Window.unboundedFollowing)
    return (
        steps.withColumn("valid_to", F.first(turn, ignorenulls=True).over(ahead))
        .where("_starts")
        .select(
            *KEY, F.col("changed_at").alias("valid_from"), "valid_to",
            "type", "grade", "district", "aga_division", "ps_mc_uc", "city", "tags",
        )
    )


#: What the district summary depends on.
_COUNTED = ["type", "grade", "district", "deleted"]


def places_now(listings: DataFrame) -> DataFrame:
    """Every cleaned place with its counted fields, before any change; ``before`` is NULL."""
    before = F.lit(None).cast("struct<type: string, grade: string, district: string, deleted: boolean>")
    return initial_state(listings).select(*KEY, *_COUNTED, "changed_at", "change_id", before.alias("before"))


def replaced_places(known: DataFrame, changes: DataFrame) -> DataFrame:
    """The places that a batch of changes alters, each with its fields ``before``.

    ``known`` holds all earlier states of all places; the newest of a place
    counts, and only places named by the batch are grouped.
    """
    state = [*_COUNTED, "changed_at", "change_id"]
    incoming = change_rows(changes).select(*KEY, *state, F.lit(True).alias("new"))
    named = incoming.select(*[F.col(c).alias(f"_{c}") for c in KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    rows = known.join(named, same, "left_semi").select(*KEY, *state, F.lit(False).alias("new")).unionByName(incoming)
    version = _version(F.col("changed_at"), F.col("change_id"))
    newest = F.max(F.struct(version.alias("v"), "new", *state))
    old = F.max(F.when(~F.col("new"), F.struct(version.alias("v"), *_COUNTED)))
    found = rows.groupBy(*KEY).agg(newest.alias("n"), old.alias("o")).where("n.new")
    before = F.when(F.col("o").isNotNull(), F.struct(*[F.col(f"o.{c}").alias(c) for c in _COUNTED]))
    return found.select(*KEY, *[F.col(f"n.{c}").alias(c) for c in state], before.alias("before"))


def changed_counts(counts: DataFrame, replaced: DataFrame) -> DataFrame:
    """Counts by district and type without what places were and with what they became."""
    now = F.struct(*_COUNTED)
    signed = replaced.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), now.alias("p")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("p")))).alias("s"))
    moved = signed.where(~F.col("s.p.deleted")).select(
        "s.p.district", "s.p.type",
        F.col("s.sign").cast("long").alias("places"),
        F.when(F.col("s.p.grade") == "A", F.col("s.sign")).otherwise(0).cast("long").alias("grade_a"),
    )
    summed = counts.select(*moved.columns).unionByName(moved).groupBy("district", "type")
    return summed.agg(F.sum("places").alias("places"), F.sum("grade_a").alias("grade_a")).where("places <> 0")


#: Versions of a place that stand in one row, so that a rating looks through few of them.
VERSIONS_PER_ROW = 64


def ratings_with_place_version(valid: DataFrame, places: DataFrame, history: DataFrame) -> DataFrame:
    """Valid ratings with the type, grade and district that their place had when it was rated.

    A place's versions follow each other in time, so up to
    ``VERSIONS_PER_ROW`` of them share a row that covers one span.  A rating
    meets the one row around its time and picks its version there.  The hot
    places' ratings are joined, never sorted or gathered, and adaptive
    execution splits them.  Ratings without a time, of unknown places or of
    places that were removed then keep NULLs.
    """
    version = F.struct("valid_from", "valid_to", "type", "grade", "district")
    by_place = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first())
    rows = history.select(*KEY, version.alias("v"), F.floor((F.row_number().over(by_place) - 1) / VERSIONS_PER_ROW).alias("part"))
    rows = rows.groupBy(*KEY, "part").agg(F.collect_list("v").alias("versions"))
    rows = rows.select(
        *KEY, "versions",
        F.array_min(F.transform("versions", lambda v: F.coalesce(v.valid_from, F.lit("0001-01-01").cast("timestamp")))).alias("start"),
        F.array_max(F.transform("versions", lambda v: F.coalesce(v.valid_to, F.lit("9999-12-31").cast("timestamp")))).alias("end"),
    ).alias("h")
    known = places.select(F.col("place_id").cast("long").alias("_id"), *KEY).alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in KEY]
    spans = known.join(rows, same).select("_id", "versions", "start", "end")
    at = F.col("rated_at")
    joined = valid.join(spans, (F.col("place_id") == F.col("_id")) & (at >= F.col("start")) & (at < F.col("end")), "left")
    in_force = F.filter("versions", lambda v: (v.valid_from.isNull() | (v.valid_from <= at)) & (v.valid_to.isNull() | (v.valid_to > at)))
    found = joined.withColumn("v", F.try_element_at(in_force, F.lit(1)))
    return found.select("user_id", "place_id", "rating", "rated_at", "received_at", "v.type", "v.grade", "v.district", "v.valid_from", "v.valid_to")


def rekey_ratings(valid: DataFrame, places: DataFrame, merged: DataFrame) -> DataFrame:
    """Valid ratings with the ``merged`` catalogue's place ids and a ``reason`` where there is none.

    ``reason`` is ``unknown_place`` for ids that ``places`` does not have and
    ``removed_place`` for places gone from ``merged``; such rows keep their
    old id.
    """
    old, new = places.select("place_id", *KEY).alias("o"), merged.select("place_id", *KEY).alias("n")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in KEY]
    ids = old.join(new, same, "left").select(
        F.col("o.place_id").cast("long").alias("_old"), F.col("n.place_id").cast("long").alias("_new")
    )
    reason = F.when(F.col("_old").isNull(), F.lit("unknown_place")).when(F.col("_new").isNull(), F.lit("removed_place"))
    # The ids are hashed, so that no task has to sort its ratings, which may be mostly of one place.
    joined = valid.join(ids.hint("shuffle_hash"), valid["place_id"] == ids["_old"], "left")
    return joined.select(
        "user_id", F.coalesce("_new", "place_id").alias("place_id"), "rating", "rated_at", "received_at",
        reason.alias("reason"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the merged catalogue.

from placecraft.operators.catalogue import CLEAN_PLACES_CTES as _PLACES
from placecraft.operators.catalogue import city_sql as _city_sql
from placecraft.operators.catalogue import CLEAN_PLACES_SQL as _CLEAN_PLACES_SQL
from placecraft.operators.catalogue import tags_sql as _tags_sql
from placecraft.operators.ratings import VALID_RATINGS_CTE as _VALID


def _merged_catalogue_sql(change_filter: str) -> str:
    return "WITH " + _PLACES + f""",
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM listing_changes) WHERE copy = 1),
chn AS (
  SELECT change_id, changed_at, op, trim(type, ' ') AS type, trim(name, ' ') AS name, trim(address, ' ') AS address,
         coalesce(grade, 'Unrated') AS grade, coalesce(trim(district, ' '), 'Unknown') AS district, aga_division, ps_mc_uc
  FROM ch WHERE {change_filter}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, address ORDER BY changed_at DESC, change_id DESC) AS rn FROM chn)
  WHERE rn = 1),
kept AS (
  SELECT e.type, e.name, e.address, e.grade, e.district, e.aga_division, e.ps_mc_uc, e.city, e.tags FROM enriched e
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.name IS NOT DISTINCT FROM e.name AND l.address IS NOT DISTINCT FROM e.address)),
ups AS (
  SELECT type, name, address, grade, district, aga_division, ps_mc_uc, {_city_sql('address')} AS city,
         {_tags_sql('name', 'type')} AS tags
  FROM latest WHERE op <> 'delete'),
merged AS (SELECT * FROM kept UNION ALL SELECT * FROM ups)
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, address ASC NULLS FIRST) AS INTEGER) AS place_id,
       type, name, address, grade, district, aga_division, ps_mc_uc, city, tags
FROM merged
"""


def catalogue_as_of_sql(as_of_utc: str) -> str:
    """Reference SQL of the catalogue at ``as_of_utc`` (``YYYY-MM-DD HH:MM:SS``, UTC)."""
    return _merged_catalogue_sql(f"changed_at <= TIMESTAMPTZ '{as_of_utc}+00'")


MERGED_CATALOGUE_SQL = _merged_catalogue_sql("TRUE")

CATALOGUE_AS_OF_MID_YEAR_SQL = catalogue_as_of_sql("2026-07-01 00:00:00")

REKEYED_RATINGS_SQL = f"""WITH {_VALID}
SELECT v.user_id, CAST(n.place_id AS BIGINT) AS place_id, v.rating, v.rated_at, v.received_at
FROM valid v
JOIN ({_CLEAN_PLACES_SQL}) o ON o.place_id = v.place_id
JOIN ({MERGED_CATALOGUE_SQL}) n ON n.name IS NOT DISTINCT FROM o.name AND n.address IS NOT DISTINCT FROM o.address
"""

# Every place's states in order of time; a state that differs from the one before starts a version.
_HISTORY_CTES = f"""{_PLACES},
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS copy FROM listing_changes) WHERE copy = 1),
told AS (
  SELECT name, address, type, grade, district, aga_division, ps_mc_uc, FALSE AS deleted, NULL AS since, NULL AS id FROM enriched
  UNION ALL
  SELECT trim(name, ' '), trim(address, ' '), trim(type, ' '), coalesce(grade, 'Unrated'), coalesce(trim(district, ' '), 'Unknown'),
         aga_division, ps_mc_uc, op = 'delete', changed_at, change_id FROM ch),
states AS (
  SELECT *, row(deleted, type, grade, district, aga_division, ps_mc_uc) AS state FROM told
  QUALIFY row_number() OVER (PARTITION BY name, address, since ORDER BY id DESC) = 1),
turns AS (
  SELECT *, lag(state) OVER w AS before, lag(deleted) OVER w AS was_deleted FROM states
  WINDOW w AS (PARTITION BY name, address ORDER BY since NULLS FIRST)),
effective AS (
  SELECT * FROM turns WHERE before IS NULL OR (deleted AND NOT was_deleted) OR (NOT deleted AND state IS DISTINCT FROM before)),
history AS (
  SELECT * FROM (SELECT *, lead(since) OVER (PARTITION BY name, address ORDER BY since NULLS FIRST) AS until FROM effective) WHERE NOT deleted)
"""

PLACE_HISTORY_SQL = f"""WITH {_HISTORY_CTES}
SELECT name, address, since AS valid_from, until AS valid_to, type, grade, district, aga_division, ps_mc_uc,
       {_city_sql('address')} AS city, {_tags_sql('name', 'type')} AS tags
FROM history
"""

RATINGS_WITH_PLACE_VERSION_SQL = f"""WITH {_HISTORY_CTES},
{_VALID}
SELECT v.user_id, v.place_id, v.rating, v.rated_at, v.received_at, h.type, h.grade, h.district, h.since AS valid_from, h.until AS valid_to
FROM valid v LEFT JOIN (SELECT p.place_id, s.* FROM places p JOIN history s
  ON s.name IS NOT DISTINCT FROM p.name AND s.address IS NOT DISTINCT FROM p.address) h
  ON h.place_id = v.place_id AND (h.since IS NULL OR h.since <= v.rated_at) AND (h.until IS NULL OR h.until > v.rated_at) AND v.rated_at IS NOT NULL
"""

CHANGED_DISTRICT_SUMMARY_SQL = f"""WITH merged AS ({MERGED_CATALOGUE_SQL}),
pairs AS (SELECT district, type, count(*) AS n FROM merged GROUP BY district, type),
top AS (SELECT district, type FROM pairs
        QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, type ASC NULLS LAST) = 1),
totals AS (SELECT district, count(*) AS total, count(*) FILTER (grade = 'A') AS grade_a_count FROM merged GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY total DESC, t.district ASC NULLS LAST) AS INTEGER) AS position,
       t.district, t.total, top.type AS dominant_type, t.grade_a_count
FROM totals t JOIN top ON top.district IS NOT DISTINCT FROM t.district
"""
