"""Generated users and ratings: exact sizes, valid keys, distributions and partition independence."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placecraft.operators import generation as gen
from placecraft.operators.ratings import preference_lists
from placecraft.plans import jobs


def _places(spark, base):
    return jobs.cleaned(spark, base).cache()


def _rating_law(weight):
    """Mean and standard deviation of 2.5 + 0.4 w + 0.6 z in half stars from 1 to 5."""
    stars = np.arange(1, 5.25, 0.5)
    edges = [-math.inf, *(stars[:-1] + 0.25), math.inf]
    below = [0.5 * (1 + math.erf((e - 2.5 - 0.4 * weight) / 0.6 / math.sqrt(2))) for e in edges]
    chance = np.diff(below)
    mean = float(chance @ stars)
    return mean, math.sqrt(float(chance @ (stars - mean) ** 2))


def test_users_distribution_and_determinism(spark, sf001):
    places = _places(spark, sf001)
    n = 3000
    users = gen.generate_users(places, n, seed=7).collect()
    assert sorted(u.user_id for u in users) == list(range(1, n + 1))
    districts = sorted({r.district for r in places.select("district").collect() if r.district is not None})
    types = sorted({r.type for r in places.select("type").collect() if r.type is not None})
    for u in users:
        assert len(u.preferred_types) == min(2, len(types)) and len(set(u.preferred_types)) == len(u.preferred_types)
        assert u.home_district in districts
    d_counts = Counter(u.home_district for u in users)
    p = 1 / len(districts)
    for d in districts:
        assert abs(d_counts[d] - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    t_counts = Counter(t for u in users for t in u.preferred_types)
    q = 2 / len(types)
    for t in types:
        assert abs(t_counts[t] - n * q) <= 5 * math.sqrt(n * q * (1 - q))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = gen.generate_users(places.repartition(5), n, seed=7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again)) == sorted(map(tuple, users))


def test_interactions_and_ratings(spark, sf001):
    places = _places(spark, sf001)
    users = preference_lists(jobs.users(spark, sf001))
    n = 20000
    picks = gen.sample_interactions(users, places, n, seed=3).collect()
    assert len(picks) == n
    n_places = places.count()
    assert all(1 <= p.place_id <= n_places and 1 <= p.weight <= 7 for p in picks)

    # Expected fallback share: mean over drawn users of (1 - mean w / 7)^8.
    pl = places.select("place_id", "type", "district", "grade").toPandas()
    us = {r.user_id: r for r in users.collect()}
    def weights(u):
        prefs = set(u.prefs or [])
        return 1 + 3 * pl["type"].isin(prefs).to_numpy() + 2 * (pl["district"] == u.home_district).to_numpy() + (pl["grade"] == "A").to_numpy()
    w_by_user = {uid: weights(u) for uid, u in us.items()}
    fallback = np.mean([(1 - w_by_user[p.user_id].mean() / 7) ** 8 for p in picks])
    by_id = dict(zip(pl["place_id"], range(len(pl))))
    non_matching = sum(1 for p in picks if p.weight != w_by_user[p.user_id][by_id[p.place_id]])
    # A weight differs from the true affinity only for fallback picks (weight 1).
    assert all(p.weight == 1 for p in picks if p.weight != w_by_user[p.user_id][by_id[p.place_id]])
    assert non_matching <= n * fallback + 5 * math.sqrt(n * fallback)

    ratings = gen.generate_ratings(users, places, n, seed=3)
    rows = ratings.collect()
    assert len(rows) == n
    assert all(1.0 <= r.rating <= 5.0 and r.rating * 2 == int(r.rating * 2) for r in rows)

    # Share of each weight: what an accepted candidate of the drawn users has, and 1 for the fallback.
    expected = np.zeros(8)
    for p in picks:
        w = w_by_user[p.user_id]
        missed = (1 - w.mean() / 7) ** 8
        expected += (1 - missed) * np.bincount(w, weights=w, minlength=8) / w.sum()
        expected[1] += missed
    seen = Counter(p.weight for p in picks)
    for weight in range(1, 8):
        share = expected[weight] / n
        assert abs(seen[weight] - n * share) <= 5 * math.sqrt(n * share * (1 - share)) + 1e-9, weight

    # Mean rating of each weight, over pairs drawn once, against the rounded and clamped normal.
    drawn = Counter((p.user_id, p.place_id) for p in picks)
    weight_of = {(p.user_id, p.place_id): p.weight for p in picks}
    by_weight = {}
    for r in rows:
        if drawn[r.user_id, r.place_id] == 1:
            by_weight.setdefault(weight_of[r.user_id, r.place_id], []).append(r.rating)
    for weight, values in by_weight.items():
        mean, deviation = _rating_law(weight)
        assert abs(np.mean(values) - mean) <= 5 * deviation / math.sqrt(len(values)), weight


def test_ratings_do_not_depend_on_partitioning(spark, sf001):
    places = _places(spark, sf001)
    users = preference_lists(jobs.users(spark, sf001))
    a = sorted(map(tuple, gen.generate_ratings(users, places, 3000, seed=42).collect()))
    b = sorted(map(tuple, gen.generate_ratings(users.repartition(7), places.repartition(3), 3000, seed=42).collect()))
    assert a == b


def test_rating_rounding_rule(spark):
    df = spark.createDataFrame([(3.25,), (3.75,), (5.4,), (0.2,), (2.25,)], "x double")
    out = df.select(gen.rating_from_weight(F.lit(0), (F.col("x") - F.lit(2.5)) / F.lit(0.6)).alias("r")).collect()
    assert [r.r for r in out] == [3.0, 4.0, 5.0, 1.0, 2.0]


def test_single_type_catalogue_gives_one_preference(spark):
    # Made-up catalogue with one place type for the test.
    places = spark.createDataFrame(
        [(1, "Restaurants", "a", "A"), (2, "Restaurants", "b", "B"), (3, "Restaurants", "a", "Unrated")],
        "place_id int, type string, district string, grade string",
    )
    users = gen.generate_users(places, 40, seed=1).collect()
    assert all(u.preferred_types == ["Restaurants"] for u in users)
    assert {u.home_district for u in users} <= {"a", "b"}
