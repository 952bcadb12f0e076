"""Single-user lookup, preference packing and the JSON report export."""

from pyspark.sql import functions as F

from placecraft.operators import ratings as rt
from placecraft.plans.pipelines import export_report_json


def test_preferences_pack_and_unpack(spark):
    users = spark.createDataFrame(
        [(1, "d", "Restaurants|Spice Gardens"), (2, None, "Travel Agents|"), (3, "x", None)],
        "user_id long, home_district string, preferred_types string",
    )
    lists = rt.preference_lists(users)
    packed = {r.user_id: r.p for r in lists.select("user_id", rt.pack_preferences(F.col("prefs")).alias("p")).collect()}
    assert packed == {1: "Restaurants|Spice Gardens", 2: "Travel Agents", 3: None}


def test_report_json_export(spark, scratch):
    report = spark.createDataFrame(
        [("n_places", 1, None, None, 10.0, None), ("type_distribution", 1, 'Ñ "x"', None, 4.0, None)],
        "section string, position int, label string, detail string, value double, extra double",
    )
    path = export_report_json(spark, report, f"{scratch}/report-json")
    back = spark.read.schema(report.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
    assert all("extra" in line for line in spark.read.text(path).toPandas()["value"])
