"""District clustering: standardised type mix, K-Means, labels and cost.

A district's point has one coordinate per place type: the number of its
places of that type, standardised per type over all districts with the
sample (n - 1) standard deviation.  Everything is kept in long form
``(district, type, value)`` so that no step needs the type list on the
driver; vectors are only assembled for the K-Means fit, per district, from
at most one entry per type.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.operators.numbering import number_rows
from placecraft.operators.profiling import district_profile
from placecraft.session import ensure_checkpoint_dir


def district_features(places: DataFrame) -> DataFrame:
    """``(district, type, places, scaled)`` for every district and type (NULL type included)."""
    profile = district_profile(places)
    stats = profile.groupBy("type").agg(
        F.avg("places").alias("_mean"), F.stddev_samp("places").alias("_sd")
    )
    joined = profile.join(stats, profile["type"].eqNullSafe(stats["type"])).drop(stats["type"])
    scaled = F.when(F.col("_sd").isNull() | (F.col("_sd") == F.lit(0.0)), F.lit(0.0)).otherwise(
        (F.col("places") - F.col("_mean")) / F.col("_sd")
    )
    return joined.select("district", "type", F.col("places").cast("long").alias("places"), scaled.alias("scaled"))


def stand_in_assignment(places: DataFrame, k: int = 4) -> DataFrame:
    """Fixed assignment: a district's zero-based position in code-point order, modulo ``k``."""
    districts = places.select("district").distinct()
    numbered = number_rows(
        districts, [F.col("district").asc()], id_col="_rank", start=0, id_type="long", materialize=False
    )
    return numbered.select("district", (F.col("_rank") % F.lit(k)).cast("int").alias("prediction"))


def cluster_labels(features: DataFrame, assignment: DataFrame) -> DataFrame:
    """``<type>-heavy`` per cluster: the type with the largest summed raw count.

    Ties go to the smaller type in code-point order, the NULL type last
    (written ``null``).  Labels may repeat across clusters.
    """
    sums = features.join(assignment, "district").groupBy("prediction", "type").agg(F.sum("places").alias("_sum"))
    best = sums.groupBy("prediction").agg(
        F.min(
            F.struct(
                (-F.col("_sum")).alias("neg"),
                F.col("type").isNull().alias("null_type"),
                F.col("type").alias("type"),
            )
        ).alias("_best")
    )
    return best.select(
        "prediction", F.concat(F.coalesce(F.col("_best.type"), F.lit("null")), F.lit("-heavy")).alias("cluster_label")
    )


def label_districts(assignment: DataFrame, labels: DataFrame) -> DataFrame:
    """Each district with its cluster number and that cluster's label (joined on the number)."""
    return assignment.join(labels, "prediction").select("district", "prediction", "cluster_label")


def clustering_cost(features: DataFrame, assignment: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances of the scaled points to their cluster means."""
    pts = features.join(assignment, "district")
    means = pts.groupBy("prediction", "type").agg(F.avg("scaled").alias("_m"))
    sq = pts.join(means, (pts["prediction"] == means["prediction"]) & pts["type"].eqNullSafe(means["type"]))
    return sq.agg(F.coalesce(F.sum(F.pow(F.col("scaled") - F.col("_m"), 2)), F.lit(0.0)).alias("cost"))


def district_vectors(features: DataFrame) -> DataFrame:
    """One row per district with its scaled coordinates as a vector, types in a fixed order.

    Every district has an entry for every type, so sorting each district's
    (type is NULL, type, value) entries gives the same dimension order
    everywhere (types ascending, the NULL type last) without a type list.
    """
    entry = F.struct(F.col("type").isNull().alias("_null"), F.col("type").alias("_type"), F.col("scaled").alias("_v"))
    coords = features.groupBy("district").agg(F.sort_array(F.collect_list(entry)).alias("_c"))
    return coords.select("district", array_to_vector(F.transform("_c", lambda c: c["_v"])).alias("features"))


def fit_district_clusters(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20, tol: float = 1e-4):
    """Fit K-Means on the district vectors; returns (model, assigned districts), without districts (None, no rows).

    The vectors are range-partitioned and sorted by district, so the seeded
    initialisation sees the same rows in the same order every run, and
    checkpointed, so the iterations read materialised points instead of
    re-deriving them from the catalogue.
    """
    ensure_checkpoint_dir(features.sparkSession)
    vectors = district_vectors(features)
    ordered = vectors.repartitionByRange("district").sortWithinPartitions("district").checkpoint(eager=True)
    if ordered.isEmpty():
        return None, ordered.select("district", F.lit(0).alias("prediction"), "features")
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="prediction")
    model = km.fit(ordered)
    assigned = model.transform(ordered).select("district", F.col("prediction").cast("int").alias("prediction"), "features")
    return model, assigned


def cluster_districts(places: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-Means clusters of districts by type mix, each with its ``<type>-heavy`` label."""
    features = district_features(places)
    _, assigned = fit_district_clusters(features, k, seed)
    assignment = assigned.select("district", "prediction")
    return label_districts(assignment, cluster_labels(features, assignment))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the standardised matrix and the fixed assignment.

from placecraft.operators.catalogue import CLEAN_PLACES_CTES as _PLACES

_FEATURES_CTES = _PLACES + """,
c AS (SELECT district, type, count(*) AS places FROM places GROUP BY district, type),
grid AS (
  SELECT ds.district, ts.type, coalesce(c.places, 0) AS places
  FROM (SELECT DISTINCT district FROM places) ds CROSS JOIN (SELECT DISTINCT type FROM places) ts
  LEFT JOIN c ON c.district = ds.district AND c.type IS NOT DISTINCT FROM ts.type),
stats AS (SELECT type, avg(places) AS m, stddev_samp(places) AS sd FROM grid GROUP BY type),
features AS (
  SELECT g.district, g.type, g.places,
         CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (g.places - s.m) / s.sd END AS scaled
  FROM grid g JOIN stats s ON s.type IS NOT DISTINCT FROM g.type),
assignment AS (
  SELECT district, CAST((row_number() OVER (ORDER BY district) - 1) % 4 AS INTEGER) AS prediction
  FROM (SELECT DISTINCT district FROM places)),
labels AS (
  SELECT prediction, coalesce(type, 'null') || '-heavy' AS cluster_label FROM (
    SELECT prediction, type, row_number() OVER (PARTITION BY prediction ORDER BY total DESC, type ASC NULLS LAST) AS rn
    FROM (SELECT a.prediction, f.type, sum(f.places) AS total FROM features f JOIN assignment a USING (district)
          GROUP BY a.prediction, f.type))
  WHERE rn = 1)
"""

DISTRICT_FEATURES_SQL = "WITH " + _FEATURES_CTES + " SELECT * FROM features"

STAND_IN_CLUSTER_LABELS_SQL = "WITH " + _FEATURES_CTES + " SELECT * FROM labels"

STAND_IN_LABELLED_DISTRICTS_SQL = "WITH " + _FEATURES_CTES + """
SELECT a.district, a.prediction, l.cluster_label FROM assignment a JOIN labels l USING (prediction)
"""

STAND_IN_CLUSTERING_COST_SQL = "WITH " + _FEATURES_CTES + """,
pts AS (SELECT f.*, a.prediction FROM features f JOIN assignment a USING (district)),
means AS (SELECT prediction, type, avg(scaled) AS m FROM pts GROUP BY prediction, type)
SELECT coalesce(sum((p.scaled - m.m) * (p.scaled - m.m)), 0.0) AS cost
FROM pts p JOIN means m ON m.prediction = p.prediction AND m.type IS NOT DISTINCT FROM p.type
"""
