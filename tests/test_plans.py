"""No job evaluates a Python function for its rows.

Scoring of recommendations (``MapInArrow``) is the exception; plain texts of places are checkpointed before.
"""

import inspect

import pytest
from pyspark.sql import functions as F

from placecraft.operators.changes import rekey_ratings
from placecraft.operators.ratings import affinity_weights
from placecraft.plans import jobs

HELPERS = {"listings", "cleaned", "unnumbered", "ratings", "users", "checked", "valid", "fitted"}
JOBS = [
    f for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.fixture
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def first_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_pairs_are_not_sorted_to_weigh_them(unbroadcast):
    pairs = unbroadcast.range(9).select(F.col("id").alias("user_id"), F.col("id").alias("place_id"))
    users = unbroadcast.range(9).selectExpr("id AS user_id", "'East' AS home_district", "'Bar|Spa' AS preferred_types")
    places = unbroadcast.range(9).selectExpr("id AS place_id", "'Bar' AS type", "'East' AS district", "'A' AS grade")
    plan = first_plan(affinity_weights(pairs, users, places))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_ratings_are_not_sorted_to_rekey_them(unbroadcast):
    ratings = unbroadcast.range(9).selectExpr("id AS user_id", "id AS place_id", "4D AS rating", "now() AS rated_at", "now() AS received_at")
    places = unbroadcast.range(9).selectExpr("id AS place_id", "'Inn' AS name", "string(id) AS address")
    assert "ShuffledHashJoin [place_id" in first_plan(rekey_ratings(ratings, places, places))
