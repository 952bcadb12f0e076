"""District features, labels, cost and K-Means, on a published district matrix and planted groups."""

import numpy as np
from pyspark.sql import functions as F

from placecraft.operators import clustering as cl

TYPES = ["Restaurants", "Spa & Wellness Centers", "Spice Gardens", "Tourist Shops", "Travel Agents", "Water Sports Centers"]

# A published 34-district by 6-type count matrix with its 4-cluster assignment
# (district, cluster, then counts in the order of TYPES).
MATRIX = """Kalutara,0,12,11,0,3,13,4
Puttalam,0,5,1,0,0,11,12
Matale,2,12,2,24,7,0,0
Colombo,3,255,21,0,22,634,0
Ampara,1,0,0,0,0,14,0
Anuradhapura,1,4,1,0,0,1,0
Badulla,1,1,0,0,1,0,0
Batticaloa,1,1,1,0,0,8,1
Galle,1,37,9,1,3,13,0
Gampaha,1,61,4,0,6,99,1
Hambantota,1,2,3,0,0,1,0
Jaffna,1,9,0,0,0,2,0
Kandy,1,24,4,0,28,14,0
Kegalle,1,16,0,10,0,6,3
Kilinochchi,1,1,0,0,0,0,0
Kurunegala,1,11,0,0,0,14,0
Matara,1,7,0,0,0,3,3
Moneragala,1,4,0,0,0,0,0
Mullaitivu,1,3,0,0,0,0,0
N/A,1,0,0,0,0,1,0
Nuwara Eliya,1,3,1,0,0,1,0
Polonnaruwa,1,2,1,1,1,0,0
Ratnapura,1,3,0,0,3,2,0
Trincomalee,1,2,1,0,0,3,1
 COLOMBO 02",1,0,0,0,0,3,0
Unrated,1,0,0,0,0,2,0
 KIRIBATHGODA",1,1,0,0,0,0,0
 KOTTE ROAD,1,0,0,0,0,1,0
MAHALADUWA,1,0,0,0,0,1,0
 COLOMBO 3",1,0,0,0,0,1,0
ANDIAMBALAMA",1,0,0,0,0,1,0
 JA ELA",1,0,0,0,0,1,0
 ST. MICHAELS ROAD,1,0,0,0,0,1,0
 COLOMBO 03",1,0,0,0,0,1,0"""


def _golden(spark):
    places, assignment = [], []
    for line in MATRIX.splitlines():
        district, cluster, *counts = line.split(",")
        assignment.append((district, int(cluster)))
        for t, n in zip(TYPES, counts):
            places += [(district, t)] * int(n)
    return (
        spark.createDataFrame(places, "district string, type string").withColumn("grade", F.lit("Unrated")),
        spark.createDataFrame(assignment, "district string, prediction int"),
    )


def test_golden_cost_and_labels(spark):
    places, assignment = _golden(spark)
    assert places.count() == 1523
    features = cl.district_features(places)
    cost = cl.clustering_cost(features, assignment).first().cost
    assert abs(cost - 48.57956175319926) < 1e-9
    labels = {r.prediction: r.cluster_label for r in cl.cluster_labels(features, assignment).collect()}
    assert labels == {0: "Travel Agents-heavy", 1: "Travel Agents-heavy", 2: "Spice Gardens-heavy", 3: "Travel Agents-heavy"}


def test_features_use_sample_deviation_and_zero_for_constant(spark):
    places = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "x"), ("a", "y"), ("b", "y")], "district string, type string"
    )
    got = {(r.district, r.type): r.scaled for r in cl.district_features(places).collect()}
    # x counts are 2 and 1: mean 1.5, sample sd sqrt(0.5); y counts 1 and 1: constant
    assert abs(got[("a", "x")] - 0.5 / np.sqrt(0.5)) < 1e-12
    assert got[("a", "y")] == 0.0 and got[("b", "y")] == 0.0


def test_kmeans_laws_on_golden_matrix(spark):
    places, _ = _golden(spark)
    features = cl.district_features(places)
    _, assigned = cl.fit_district_clusters(features)
    rows = assigned.collect()
    pts = np.array([r.features.toArray() for r in rows])
    lab = np.array([r.prediction for r in rows])
    clusters = sorted(set(lab))
    assert len(rows) == 34 and len(clusters) <= 4
    means = {c: pts[lab == c].mean(axis=0) for c in clusters}
    for p, c in zip(pts, lab):
        own = np.sum((p - means[c]) ** 2)
        assert all(own <= np.sum((p - m) ** 2) + 1e-6 for m in means.values())


def test_kmeans_recovers_planted_groups(spark):
    rows = []
    for g, (t, size) in enumerate([("A", 40), ("B", 30), ("C", 20), ("D", 10)]):
        for i in range(5):
            rows += [(f"{t}{i}", t)] * (size + i)
    places = spark.createDataFrame(rows, "district string, type string")
    out = cl.cluster_districts(places)
    got = {r.district: (r.prediction, r.cluster_label) for r in out.collect()}
    for t in "ABCD":
        preds = {got[f"{t}{i}"][0] for i in range(5)}
        assert len(preds) == 1
        assert got[f"{t}0"][1] == f"{t}-heavy"
    assert len({got[f"{t}0"][0] for t in "ABCD"}) == 4


def test_reported_cost_matches_recomputation(spark):
    places, _ = _golden(spark)
    features = cl.district_features(places)
    model, assigned = cl.fit_district_clusters(features)
    recomputed = cl.clustering_cost(features, assigned.select("district", "prediction")).first().cost
    assert abs(model.summary.trainingCost - recomputed) < 1e-6 * max(1.0, recomputed)
