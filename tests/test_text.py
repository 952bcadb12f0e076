"""Edge cases of the address and tag rules, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from placecraft.functions.text import city_from_address, place_tags, type_slug

# Made-up addresses and names for the test.
CITY_CASES = [
    ("12 Hill Road, COLOMBO 03", "Colombo"),
    ("5, Lake Road, nuwara eliya ,", "Nuwara Eliya"),
    ("Pier, JA-ELA", "Ja-Ela"),
    ("x, JA-ELA", "Ja-Ela"),
    ("Box 7, 10250", "Unknown"),
    ("Fort, Colombo-07", "Colombo-"),
    ("Main St, Colombo 03.", "Colombo 03."),
    ("x, Town 03.", "Town 03."),
    ("x, Zone 1 2", "Zone 1"),
    ("No. 9, Hill Road, KOTAMARA 03", "Kotamara"),
    ("Kandy", "Kandy"),
    ("Quay,\tGALLE\t", "Galle"),
    ("Quay, GALLE ", "Galle"),
    ("  ,  , ", "Unknown"),
    ("", "Unknown"),
    (None, "Unknown"),
    ("x, école NORMALE", "École Normale"),
    ("x, \"Palm Court\" 7", "\"Palm Court\""),
    ("a,\nline two\n", "Line Two"),
]


@pytest.mark.parametrize("address,city", CITY_CASES)
def test_city(spark, address, city):
    df = spark.createDataFrame([(address,)], "address string")
    assert df.select(city_from_address(F.col("address"))).first()[0] == city


TAG_CASES = [
    ("Coral Bay Thai Kitchen", "Restaurants", ["asian-cuisine", "beach", "restaurant", "restaurants"]),
    ("Seaside Barn", "Restaurants", ["restaurants"]),
    ("Lotus", "Tourist Shops", ["tourist-shops"]),
    ("Lotus", "Spa & Wellness Centers", ["spa-and-wellness-centers", "wellness"]),
    ("Jet-Set", "Travel Agents", ["tour-operator", "travel-agents", "watersport"]),
    ("Herbal Tea", "Spice Gardens", ["cafe", "garden", "spice-gardens", "wellness"]),
    ("Corner Cafe", "Cafe", ["cafe"]),
    (None, None, ["unknown"]),
    ("Tours and tour", "", ["tour-operator", "unknown"]),
    ("Spaா", "x", ["wellness", "x"]),
    ("spa_x beach2", "x", ["x"]),
    ("Café Bar", "Restaurants", ["nightlife", "restaurants"]),
]


@pytest.mark.parametrize("name,ptype,tags", TAG_CASES)
def test_tags(spark, name, ptype, tags):
    df = spark.createDataFrame([(name, ptype)], "name string, type string")
    assert df.select(place_tags(F.col("name"), F.col("type"))).first()[0] == tags


def test_slug_strips_unicode_space_but_keeps_inner_text(spark):
    df = spark.createDataFrame([("\tSpa & Wellness Centers\t",), ("",), (None,)], "type string")
    got = [r[0] for r in df.select(type_slug(F.col("type"))).collect()]
    assert got == ["spa-and-wellness-centers", "unknown", "unknown"]


def test_text_rules_stay_in_the_jvm(spark, sf001):
    from placecraft.plans import jobs

    plan = jobs.clean_places(spark, sf001)._jdf.queryExecution().toString()
    plan += jobs.derive_tags(spark, sf001)._jdf.queryExecution().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
