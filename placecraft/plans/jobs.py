"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder that holds the input tables
(``listings``, ``listing_changes``, ``users``, ``ratings``, ``lookups``, one
Parquet table each) and returns its result as a DataFrame.  Jobs that must
write a table write it below the session's shared work folder
(:mod:`placecraft.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placecraft.operators import catalogue as cat
from placecraft.operators import profiling as prof
from placecraft.operators import ratings as rt
from placecraft.operators import serving as srv
from placecraft.functions.text import city_from_address, place_tags
from placecraft.session import fresh_dir
from placecraft.sources.tables import read_table, table_path


# ---------------------------------------------------------------- catalogue


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw catalogue rows of ``base_dir`` with their declared schema."""
    return read_table(spark, base_dir, "listings")


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue of the listings in ``base_dir``, with place ids."""
    return cat.clean_places(listings(spark, base_dir))


def unnumbered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue without ids, for profiles that need none: no sort and no numbering."""
    return cat.clean_places_unnumbered(listings(spark, base_dir))


def derive_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City of every raw catalogue row, from its free-text address."""
    return listings(spark, base_dir).select("row_no", city_from_address(F.col("address")).alias("city"))


def derive_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags plus type slug of every raw catalogue row."""
    raw = listings(spark, base_dir)
    return raw.select("row_no", place_tags(F.trim("name"), F.trim("type")).alias("tags"))


def dedupe_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving raw row (smallest row_no) of each distinct place and how many rows repeat it."""
    return cat.survivor_keys(listings(spark, base_dir)).select("row_no", "copies")


def assign_place_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place id 1..N of every surviving raw row, in (name, address) order."""
    unique = cat.survivor_keys(listings(spark, base_dir)).select("row_no", "name", "address")
    return cat.assign_place_ids(unique).select("row_no", "place_id")


def normalize_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row trimmed and defaulted, before de-duplication."""
    return cat.normalize_listings(listings(spark, base_dir))


def listing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and cleaned catalogue row counts, in one row."""
    return cat.listing_counts(listings(spark, base_dir))


def audit_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fault of every raw catalogue row, written to a table of its own."""
    from placecraft.operators.audit import audit_listings as faults

    out = fresh_dir(spark, "listing-faults")
    faults(listings(spark, base_dir)).write.parquet(out)
    return spark.read.schema("row_no long, fault string").parquet(out)


def clean_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the catalogue, write the places table, print the raw and cleaned row counts, return the table."""
    from placecraft.plans.pipelines import write_clean_places

    out = fresh_dir(spark, "catalogue")
    counts = write_clean_places(listings(spark, base_dir), out)
    print(f"catalogue: {counts['raw_rows']} raw rows, {counts['clean_rows']} cleaned places")
    return spark.read.parquet(out)


def distinct_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct districts and types of the cleaned catalogue, numbered per domain."""
    return cat.distinct_domains(unnumbered(spark, base_dir))


def place_tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cleaned place and tag."""
    return cat.place_tag_rows(cleaned(spark, base_dir))


def match_places(spark: SparkSession, base_dir: str, max_edits: int = 2) -> DataFrame:
    """Groups of cleaned places that are probably the same place, written differently."""
    from placecraft.operators.matching import match_places as match

    return match(cleaned(spark, base_dir), max_edits)


# ---------------------------------------------------------------- profiles


def type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned places per type, largest first."""
    return prof.type_distribution(unnumbered(spark, base_dir))


def grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned places per grade, largest first."""
    return prof.grade_distribution(unnumbered(spark, base_dir))


def district_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 districts with the most cleaned places."""
    return prof.district_distribution(unnumbered(spark, base_dir))


def grade_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned places per observed (type, grade) pair."""
    return prof.grade_by_type(unnumbered(spark, base_dir))


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 tags carried by the most cleaned places."""
    return prof.tag_frequency(unnumbered(spark, base_dir))


def district_grade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All places and grade-A places per district."""
    return prof.district_grade_counts(unnumbered(spark, base_dir))


def dominant_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent place type of each district."""
    return prof.dominant_type(unnumbered(spark, base_dir))


def district_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, dominant type and grade-A count per district, largest first."""
    return prof.district_summary(unnumbered(spark, base_dir))


def district_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """District-by-type count matrix in long form, zeros included."""
    return prof.district_profile(unnumbered(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, districts and the top type with its count, in one row."""
    return prof.headline_kpis(unnumbered(spark, base_dir))


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and value series for the type, tag and district charts."""
    return prof.chart_series(unnumbered(spark, base_dir))


# ---------------------------------------------------------------- ratings


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating events of ``base_dir`` with their declared schema."""
    return read_table(spark, base_dir, "ratings")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users of ``base_dir`` with their declared schema."""
    return read_table(spark, base_dir, "users")


def checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows that pass every check, copies included."""
    return rt.checked_ratings(ratings(spark, base_dir))


def valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rating rows that pass every check."""
    return rt.valid_ratings(ratings(spark, base_dir))


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined rows to their own table and return it."""
    out = fresh_dir(spark, "quarantine")
    rt.quarantine_ratings(ratings(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dedupe_rating_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rating rows with the number of identical copies."""
    return rt.dedupe_rating_events(ratings(spark, base_dir))


def user_preference_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's preferred types unpacked into ordered rows."""
    return rt.user_preference_rows(users(spark, base_dir))


def place_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated place: rows, distinct raters, mean rating and catalogue details."""
    return rt.place_rating_summary(valid(spark, base_dir), cleaned(spark, base_dir))


def rater_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rating user: rows, places, first and last rating time, and whether known."""
    return rt.rater_activity(valid(spark, base_dir), users(spark, base_dir))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating rows whose user or place is unknown, with the reason."""
    n_places = cat.survivor_keys(listings(spark, base_dir)).count()
    return rt.orphan_ratings(valid(spark, base_dir), users(spark, base_dir), n_places)


def late_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: late rows, greatest lateness and skewed-clock rows."""
    return rt.late_rating_report(ratings(spark, base_dir))


def rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ratings split into sessions by 30 minutes of inactivity."""
    return rt.rating_sessions(valid(spark, base_dir), n_rows=ratings(spark, base_dir).count())


def weekly_rating_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day windows starting every day: rating rows and mean per place."""
    return rt.weekly_rating_windows(valid(spark, base_dir))


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per place."""
    return rt.approx_distinct_raters(checked(spark, base_dir))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile rating per place type."""
    return rt.rating_quantiles(valid(spark, base_dir), cleaned(spark, base_dir))


def approx_popular_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places with at least 1% of all valid rating rows."""
    return rt.popular_places(valid(spark, base_dir))


def list_recommended_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who have recommendations, numbered in id order."""
    return rt.list_recommended_users(checked(spark, base_dir))


def lookup_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups per day that found recommendations, found none or named no user."""
    return rt.lookup_outcomes(read_table(spark, base_dir, "lookups"), checked(spark, base_dir))


def affinity_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affinity weight 1..7 of every rated (user, place) pair."""
    return rt.affinity_weights(valid(spark, base_dir), users(spark, base_dir), cleaned(spark, base_dir))


def rating_by_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean rating per affinity weight."""
    return rt.rating_by_affinity(valid(spark, base_dir), users(spark, base_dir), cleaned(spark, base_dir))


def type_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated places, rows, raters and mean rating per place type."""
    return rt.type_rating_summary(valid(spark, base_dir), cleaned(spark, base_dir))


def district_top_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's five best-rated places."""
    return rt.district_top_places(valid(spark, base_dir), cleaned(spark, base_dir))


# ---------------------------------------------------------------- serving (stand-in scores)


def stand_in_top_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rater's ten places with the highest mean rating (stand-in scores)."""
    return srv.stand_in_top_places(valid(spark, base_dir))


def enrich_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in lists with place details; unknown ids keep NULL details."""
    return srv.enrich_recommendations(stand_in_top_places(spark, base_dir), cleaned(spark, base_dir))


def nest_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nest the stand-in lists and write one record per user; return the nested rows."""
    nested = srv.nest_recommendations(enrich_recommendations(spark, base_dir))
    out = fresh_dir(spark, "nested-recommendations")
    nested.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_recommendation_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in lists written as one JSON record per user and read back unchanged."""
    from placecraft.plans.pipelines import RECOMMENDATION_RECORD, write_and_read_records

    nested = srv.nest_recommendations(enrich_recommendations(spark, base_dir))
    return write_and_read_records(spark, nested, fresh_dir(spark, "recommendation-records"), RECOMMENDATION_RECORD)


def recommendations_for_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stand-in lists as records, then answer the lookups from the written records."""
    from placecraft.plans.pipelines import RECOMMENDATION_RECORD, answer_lookups, write_and_read_records

    out = fresh_dir(spark, "recommendation-records")
    nested = srv.nest_recommendations(enrich_recommendations(spark, base_dir))
    write_and_read_records(spark, nested, out, RECOMMENDATION_RECORD)
    return answer_lookups(spark, read_table(spark, base_dir, "lookups"), out, RECOMMENDATION_RECORD)


def recommendation_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in recommendations shaped as display cards."""
    return srv.recommendation_cards(enrich_recommendations(spark, base_dir))


# ---------------------------------------------------------------- clustering


def district_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """District-by-type counts standardised per type (the clustering input)."""
    from placecraft.operators.clustering import district_features as features

    return features(unnumbered(spark, base_dir))


def _stand_in(spark: SparkSession, base_dir: str):
    from placecraft.operators import clustering as cl

    places = unnumbered(spark, base_dir)
    return cl.district_features(places), cl.stand_in_assignment(places)


def cluster_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of each cluster of the fixed district assignment."""
    from placecraft.operators.clustering import cluster_labels as labels

    features, assignment = _stand_in(spark, base_dir)
    return labels(features, assignment)


def clustering_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the fixed district assignment."""
    from placecraft.operators.clustering import clustering_cost as cost

    features, assignment = _stand_in(spark, base_dir)
    return cost(features, assignment)


def label_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district with its fixed cluster and that cluster's label."""
    from placecraft.operators import clustering as cl

    features, assignment = _stand_in(spark, base_dir)
    return cl.label_districts(assignment, cl.cluster_labels(features, assignment))


def cluster_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-Means clusters of districts by type mix, with labels."""
    from placecraft.operators.clustering import cluster_districts as clusters

    return clusters(unnumbered(spark, base_dir))


# ---------------------------------------------------------------- generation


def generate_users(spark: SparkSession, base_dir: str, n_users: int = 300, seed: int = 42) -> DataFrame:
    """Synthetic users drawn from the cleaned catalogue's districts and types."""
    from placecraft.operators.generation import generate_users as gen

    return gen(unnumbered(spark, base_dir), n_users, seed)


def _given_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.preference_lists(users(spark, base_dir))


def sample_interactions(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Preference-biased (user, place, weight) picks for the given users."""
    from placecraft.operators.generation import sample_interactions as sample

    picks = sample(_given_users(spark, base_dir), cleaned(spark, base_dir), n, seed)
    return picks.select(F.col("user_id").cast("long").alias("user_id"), "place_id", "weight")


def generate_ratings(spark: SparkSession, base_dir: str, n_ratings: int = 5000, seed: int = 42) -> DataFrame:
    """Preference-biased synthetic ratings by the given users."""
    from placecraft.operators.generation import generate_ratings as gen

    return gen(_given_users(spark, base_dir), cleaned(spark, base_dir), n_ratings, seed)


def prepare_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned places, generated users and ratings written as one version; their counts."""
    from placecraft.plans.pipelines import prepare_datasets as prepare

    return prepare(spark, listings(spark, base_dir), fresh_dir(spark, "prepared"))


# ---------------------------------------------------------------- recommendation


def fitted(spark: SparkSession, base_dir: str):
    """ALS fitted on the valid ratings of ``base_dir``: (model, user id map, place id map)."""
    from placecraft.operators import recommend as rc

    return rc.fit_recommender(valid(spark, base_dir), seen=checked(spark, base_dir))


def train_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned ALS factors of users and places."""
    from placecraft.operators import recommend as rc

    return rc.factor_table(*fitted(spark, base_dir))


def recommend_top_n(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each rater's ten best places by ALS score, flat."""
    from placecraft.operators import recommend as rc

    model, users_map, items_map = fitted(spark, base_dir)
    return rc.recommend_top_n(model, n, users_map, items_map)


def recommend_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rater's ten best places by ALS score with details, written as records."""
    from placecraft.plans.pipelines import write_model_recommendations

    return write_model_recommendations(
        spark, fitted(spark, base_dir), cleaned(spark, base_dir), fresh_dir(spark, "recommendations")
    )


def tune_recommender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of six ALS settings; the best is fitted on all ratings and saved."""
    from placecraft.operators import recommend as rc

    return rc.tune_recommender(valid(spark, base_dir), fresh_dir(spark, "tuned-recommender"))


def similar_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each place's ten most similar places by tags."""
    from placecraft.operators.similar import similar_places as similar

    return similar(cleaned(spark, base_dir), valid(spark, base_dir))


def co_rated_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each place's ten places most liked by the same users."""
    from placecraft.operators.corating import co_rated_places as co_rated

    return co_rated(valid(spark, base_dir))


def rater_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who rated in each span of months and those who came back, from a stored monthly summary."""
    from placecraft.operators.retention import STEPS, monthly_steps, retention

    out = fresh_dir(spark, "rater-months")
    monthly_steps(checked(spark, base_dir)).write.parquet(out)
    return retention(spark.read.schema(STEPS).parquet(out))


def rating_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places whose mean rating changed lastingly, with the moment and both means."""
    from placecraft.operators.shifts import rating_shifts as shifts

    return shifts(checked(spark, base_dir))


def trusted_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every rater by agreement with others; the places' levels by these weights are written."""
    from placecraft.operators.trust import trusted_raters as trusted

    return trusted(valid(spark, base_dir), fresh_dir(spark, "trusted-raters"))


def delivery_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long ratings take to arrive, per day, month and overall, from stored daily summaries."""
    from placecraft.operators.delays import SUMMARY_FIELDS, daily_delays, delay_quantiles

    out = fresh_dir(spark, "delivery-delays")
    daily_delays(ratings(spark, base_dir)).write.parquet(out)
    return delay_quantiles(spark.read.schema(SUMMARY_FIELDS).parquet(out))


def recommend_for_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten places for every user who has rated nothing yet, by preference, district and popularity."""
    from placecraft.operators.similar import recommend_for_new_users as recommend

    return recommend(users(spark, base_dir), valid(spark, base_dir), cleaned(spark, base_dir))


# ---------------------------------------------------------------- catalogue changes


def place_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every place with its period of validity."""
    from placecraft.operators.changes import place_history as history

    return history(listings(spark, base_dir), read_table(spark, base_dir, "listing_changes"))


def ratings_with_place_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid rating with its place's type, grade and district at the time it was rated."""
    from placecraft.operators import changes as ch

    return ch.ratings_with_place_version(valid(spark, base_dir), cleaned(spark, base_dir), place_history(spark, base_dir))


def rekey_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings under the place ids of the changed catalogue; the others are written with their reason."""
    from placecraft.operators import changes as ch

    merged = ch.apply_listing_changes(listings(spark, base_dir), read_table(spark, base_dir, "listing_changes"))
    rows = ch.rekey_ratings(checked(spark, base_dir), cleaned(spark, base_dir), merged)
    # Copies go after the join, in tasks of bounded size: each sorts its rows by table to write them.
    rows = rt.dealt_by(rows, ["place_id", "user_id"], ratings(spark, base_dir).count()).dropDuplicates()
    out = fresh_dir(spark, "rekeyed-ratings")
    # One pass writes two tables: <out>/table=ratings and <out>/table=set_aside.
    table = F.when(F.col("reason").isNull(), F.lit("ratings")).otherwise(F.lit("set_aside"))
    rows.withColumn("table", table).write.partitionBy("table").parquet(out)
    written = spark.read.schema(rows.schema.add("table", "string")).parquet(out)
    return written.where("table = 'ratings'").drop("reason", "table")


def apply_listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after merging the whole change feed incrementally."""
    from placecraft.plans.incremental import apply_changes_incrementally

    return apply_changes_incrementally(
        spark, listings(spark, base_dir), read_table(spark, base_dir, "listing_changes"), fresh_dir(spark, "catalogue-state")
    )


def refresh_district_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district summary kept up to date through the whole change feed, from the changes alone."""
    from placecraft.plans.incremental import refresh_district_summary as refresh

    return refresh(
        spark, listings(spark, base_dir), read_table(spark, base_dir, "listing_changes"), fresh_dir(spark, "district-summary")
    )


def catalogue_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """The catalogue as it stood at ``as_of`` (default mid-2026)."""
    from placecraft.operators.changes import catalogue_as_of as as_of_op

    return as_of_op(listings(spark, base_dir), read_table(spark, base_dir, "listing_changes"), as_of)


# ---------------------------------------------------------------- streams and pipelines

#: Files that a stream takes in one micro-batch.
FILES_PER_BATCH = 200


def _table_pattern(base_dir: str, name: str) -> str:
    # A stream reads a folder; written as a pattern, the path may also name a single file.
    return table_path(base_dir, name)[:-1] + "[t]"


def ingest_ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, de-duplicated ratings appended exactly once by a stream."""
    from placecraft.streaming.ratings_stream import ingest_ratings

    run = fresh_dir(spark, "ratings-ingest")
    return ingest_ratings(
        spark, _table_pattern(base_dir, "ratings"), f"{run}/ratings", f"{run}/quarantine", f"{run}/checkpoint", FILES_PER_BATCH
    )


def daily_place_ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed rows and mean rating per place and rating day."""
    from placecraft.streaming.ratings_stream import daily_place_ratings

    run = fresh_dir(spark, "daily-place-ratings")
    return daily_place_ratings(
        spark, _table_pattern(base_dir, "ratings"), f"{run}/out", f"{run}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )


def live_rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating sessions that a stream reports as soon as they are certainly over."""
    from placecraft.streaming.live_sessions import live_rating_sessions as live

    run = fresh_dir(spark, "live-sessions")
    return live(
        spark, _table_pattern(base_dir, "ratings"), f"{run}/out", f"{run}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )


def export_places_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned places written as CSV and read back unchanged."""
    from placecraft.plans.pipelines import export_places_csv as export

    return export(spark, cleaned(spark, base_dir), fresh_dir(spark, "places-csv"))


def analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue report, written by section and returned in long form."""
    from placecraft.plans.pipelines import analytics_report as report

    return report(spark, cleaned(spark, base_dir), fresh_dir(spark, "analytics"))


def run_all_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preparation, analytics and recommendation, resumable after a stop."""
    from placecraft.plans.pipelines import run_all_stages as run_all

    return run_all(spark, listings(spark, base_dir), fresh_dir(spark, "stages"))
