"""Multi-step pipelines: cleaned catalogue, prepared datasets, report, recommendations, stages.

Every pipeline output is a versioned table (:mod:`placecraft.sources.versioned`):
a rerun writes a new version and commits it, and readers see the newest
committed version, so earlier outputs are replaced without deleting files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placecraft.operators import catalogue as cat
from placecraft.operators import serving as srv
from placecraft.sources.files import read_records, write_records
from placecraft.sources.versioned import commit_version, latest_version, new_version_dir

log = logging.getLogger(__name__)

RECOMMENDATION_ENTRY = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("pred_rating", T.DoubleType()),
    ]
)

RECOMMENDATION_RECORD = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recs", T.ArrayType(RECOMMENDATION_ENTRY)),
    ]
)


def write_clean_places(listings: DataFrame, out: str) -> dict:
    """Clean ``listings``, write the places table to the new folder ``out`` and return both counts.

    Both counts are collected while the table is written (one pass), through
    an observation on the survivor rows.
    """
    obs = Observation("catalogue_counts")
    places = cat.places_of(listings, cat.numbered_survivors(listings))
    observed = places.observe(obs, F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("clean_rows"))
    observed.select(*cat.PLACE_COLUMNS).write.mode("errorifexists").parquet(out)
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    log.info("catalogue: %(raw_rows)d raw rows, %(clean_rows)d cleaned places", counts)
    return counts


def write_and_read_records(spark: SparkSession, nested: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    """Write one JSON record per row as the new version of ``out``; read it back with ``schema``."""
    path = new_version_dir(out)
    write_records(nested, path)
    commit_version(spark, out, path)
    return read_records(spark, latest_version(spark, out), schema)


def answer_lookups(spark: SparkSession, lookups: DataFrame, records: str, schema: T.StructType) -> DataFrame:
    """Answer lookups from the current version of the recommendation records at ``records``.

    A missing artefact raises instead of answering "not found" for everyone.
    """
    nested = read_records(spark, latest_version(spark, records), schema)
    return srv.recommendations_for_users(lookups, nested)


PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in ["type", "name", "address", "grade", "district", "aga_division", "ps_mc_uc", "city"]],
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def export_places_csv(spark: SparkSession, places: DataFrame, out: str) -> DataFrame:
    """Write the places as headed CSV (one dialect) as the new version of ``out``; read it back."""
    from placecraft.sources.files import read_csv, write_csv

    path = new_version_dir(out)
    write_csv(places.select(*cat.PLACE_COLUMNS), path)
    commit_version(spark, out, path)
    return read_csv(spark, latest_version(spark, out), PLACES_SCHEMA)


def prepare_datasets(
    spark: SparkSession,
    listings: DataFrame,
    out: str,
    n_users: int = 300,
    n_ratings: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Clean the catalogue, generate users and ratings from it and write all three tables.

    Writes ``places``, ``users`` and ``ratings`` as one new version of
    ``out`` (replacing earlier outputs; read them with :func:`prepared_table`)
    and returns one row of counts.  Rerunning with the same parameters writes
    identical tables, whatever the partitioning.
    """
    from placecraft.operators.generation import generate_ratings, generate_users

    version = new_version_dir(out)
    counts = write_clean_places(listings, f"{version}/places")
    places = spark.read.parquet(f"{version}/places")
    generate_users(places, n_users, seed).write.mode("errorifexists").parquet(f"{version}/users")
    written_users = spark.read.parquet(f"{version}/users").select(
        "user_id", "home_district", F.col("preferred_types").alias("prefs")
    )
    generate_ratings(written_users, places, n_ratings, seed).write.mode("errorifexists").parquet(f"{version}/ratings")
    n_u = spark.read.parquet(f"{version}/users").count()
    n_r = spark.read.parquet(f"{version}/ratings").count()
    commit_version(spark, out, version)
    return spark.createDataFrame(
        [(counts["raw_rows"], counts["clean_rows"], n_u, n_r)],
        "raw_rows bigint, clean_rows bigint, users bigint, ratings bigint",
    )


def prepared_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the tables (places, users, ratings) of the current prepared version at ``out``."""
    return spark.read.parquet(f"{latest_version(spark, out)}/{table}")


MODEL_RECOMMENDATION_RECORD = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField(
            "recs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("place_id", T.LongType()),
                        *[T.StructField(c, T.StringType()) for c in ["name", "type", "city", "district"]],
                        T.StructField("tags", T.ArrayType(T.StringType())),
                        T.StructField("pred_rating", T.FloatType()),
                    ]
                )
            ),
        ),
    ]
)


def write_model_recommendations(spark: SparkSession, fitted, places: DataFrame, out: str, n: int = 10) -> DataFrame:
    """Write each rater's top ``n`` from a fitted model (model, user map, place map) as records."""
    from placecraft.operators import recommend as rc

    model, users_map, items_map = fitted
    nested = rc.nest_model_recommendations(rc.recommend_top_n(model, n, users_map, items_map), places)
    return write_and_read_records(spark, nested, out, MODEL_RECOMMENDATION_RECORD)


def recommend_places(spark: SparkSession, ratings: DataFrame, places: DataFrame, out: str, n: int = 10) -> DataFrame:
    """Train ALS on valid ratings, write each rater's top ``n`` with details as records, read back."""
    from placecraft.operators import recommend as rc
    from placecraft.operators.ratings import valid_ratings

    return write_model_recommendations(spark, rc.fit_recommender(valid_ratings(ratings)), places, out, n)


REPORT_SCHEMA = "section string, position int, label string, detail string, value double, extra double"


def report_sections(spark: SparkSession, places: DataFrame) -> dict[str, DataFrame]:
    """Every section of the catalogue report as its own table."""
    from placecraft.operators import clustering as cl
    from placecraft.operators import profiling as prof

    from placecraft.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # All sections but the tags follow from the counts by district, type and grade.
    tally = prof.tally(places).checkpoint(eager=True)
    features = cl.district_features(tally).checkpoint(eager=True)
    _, assigned = cl.fit_district_clusters(features)
    assignment = assigned.select("district", "prediction")
    labels = cl.cluster_labels(features, assignment)
    return {
        "n_places": tally.agg(F.coalesce(F.sum("tallied"), F.lit(0)).alias("n_places")),
        "type_distribution": prof.type_distribution(tally),
        "district_distribution": prof.district_distribution(tally),
        "grade_distribution": prof.grade_distribution(tally),
        "grade_by_type": prof.grade_by_type(tally),
        "tag_frequency": prof.tag_frequency(places),
        "district_summary": prof.district_summary(tally),
        "district_profile": prof.district_profile(tally),
        "cluster_labels": labels,
        "clusters": cl.label_districts(assignment, labels),
        "training_cost": cl.clustering_cost(features, assignment),
    }


def _as_report_rows(name: str, df: DataFrame) -> DataFrame:
    pos = F.col("position").cast("int") if "position" in df.columns else F.lit(1)
    shapes = {
        "n_places": (F.lit(None), F.lit(None), F.col("n_places"), F.lit(None)),
        "type_distribution": (F.col("type"), F.lit(None), F.col("places"), F.lit(None)),
        "district_distribution": (F.col("district"), F.lit(None), F.col("places"), F.lit(None)),
        "grade_distribution": (F.col("grade"), F.lit(None), F.col("places"), F.lit(None)),
        "grade_by_type": (F.col("type"), F.col("grade"), F.col("places"), F.lit(None)),
        "tag_frequency": (F.col("tag"), F.lit(None), F.col("places"), F.lit(None)),
        "district_summary": (F.col("district"), F.col("dominant_type"), F.col("total"), F.col("grade_a_count")),
        "district_profile": (F.col("district"), F.col("type"), F.col("places"), F.lit(None)),
        "cluster_labels": (F.col("cluster_label"), F.lit(None), F.col("prediction"), F.lit(None)),
        "clusters": (F.col("district"), F.col("cluster_label"), F.col("prediction"), F.lit(None)),
        "training_cost": (F.lit(None), F.lit(None), F.col("cost"), F.lit(None)),
    }
    label, detail, value, extra = shapes[name]
    return df.select(
        F.lit(name).alias("section"),
        pos.alias("position"),
        label.cast("string").alias("label"),
        detail.cast("string").alias("detail"),
        value.cast("double").alias("value"),
        extra.cast("double").alias("extra"),
    )


def analytics_report(spark: SparkSession, places: DataFrame, out: str) -> DataFrame:
    """Write the catalogue report as one new version of ``out`` and return it in long form.

    All sections are stacked into the long form ``(section, position,
    label, detail, value, extra)`` and written in one job, partitioned by
    section, so each section is its own folder and the report is never one
    giant row.  The same rows are written as JSON records to ``out`` + "-json".
    """
    sections = report_sections(spark, places)
    long = None
    for name, df in sections.items():
        part = _as_report_rows(name, df)
        long = part if long is None else long.unionByName(part)
    version = new_version_dir(out)
    long.write.mode("errorifexists").partitionBy("section").parquet(version)
    commit_version(spark, out, version)
    report = read_report(spark, out)
    export_report_json(spark, report, f"{out.rstrip('/')}-json")
    return report


def read_report(spark: SparkSession, out: str, section: str | None = None) -> DataFrame:
    """The current version of the report at ``out`` in long form, or one ``section`` of it.

    Selecting a section reads only that section's folder (partition pruning);
    a report that was never written is an error.
    """
    report = spark.read.parquet(latest_version(spark, out))
    if section is not None:
        report = report.where(F.col("section") == F.lit(section))
    return report.select("section", "position", "label", "detail", "value", "extra")


def export_report_json(spark: SparkSession, report: DataFrame, out: str) -> str:
    """Write the long-form report as JSON records (one per report row) as a new version of ``out``.

    NULL fields are written out, so every record has the same keys; the
    folder of the committed version is returned.
    """
    path = new_version_dir(out)
    write_records(report.select("section", "position", "label", "detail", "value", "extra"), path)
    commit_version(spark, out, path)
    return path


STAGES = ["prepare", "analytics", "recommend"]


def _log_stage(spark: SparkSession, out: str, stage: str, event: str) -> None:
    row = spark.createDataFrame([(stage, event)], "stage string, event string")
    row.coalesce(1).write.mode("append").parquet(f"{out}/_stages")


def run_all_stages(spark: SparkSession, listings: DataFrame, out: str, stop_after: str | None = None) -> DataFrame:
    """Run preparation, analytics and recommendation in order, resuming after a stop.

    Each stage writes a versioned table below ``out`` and then appends a
    ``done`` row to the run's stage log; a rerun skips the stages logged as
    done, and later stages read what earlier ones committed.  ``stop_after``
    ends the run after the named stage, as a crash would.  Returns one row
    per stage with whether it ran in this call or was already done.
    """
    from placecraft.operators.recommend import fit_recommender

    _log_stage(spark, out, "run", "start")
    log = spark.read.parquet(f"{out}/_stages")
    done = {r.stage for r in log.where(F.col("event") == F.lit("done")).select("stage").distinct().collect()}
    status = []
    for stage in STAGES:
        target = f"{out}/{stage}"
        if stage in done:
            status.append((stage, "skipped"))
        else:
            if stage == "prepare":
                prepare_datasets(spark, listings, target)
            elif stage == "analytics":
                analytics_report(spark, prepared_table(spark, f"{out}/prepare", "places"), target)
            else:
                # Prepared ratings are separate events, so rows that look alike all count.
                fitted = fit_recommender(prepared_table(spark, f"{out}/prepare", "ratings"))
                write_model_recommendations(spark, fitted, prepared_table(spark, f"{out}/prepare", "places"), target)
            _log_stage(spark, out, stage, "done")
            status.append((stage, "ran"))
        if stop_after == stage:
            break
    return spark.createDataFrame(status, "stage string, status string")
