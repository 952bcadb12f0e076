"""Cleaning, de-duplication and numbering on small rows that carry the awkward cases."""

from pyspark.sql import functions as F

from placecraft.operators import catalogue as cat
from placecraft.operators.numbering import number_rows, rank_within
from placecraft.sources.tables import LISTINGS

# Made-up catalogue rows for the test: padding, tabs, case variants, NULL keys.
ROWS = [
    (1, "Restaurants", "Palm Cafe", "1, Main St, COLOMBO 03", None, "Varandel", "a", "b"),
    (2, " Restaurants ", " Palm Cafe ", " 1, Main St, COLOMBO 03 ", "C", " Other ", "c", "d"),
    (3, "Restaurants", "PALM CAFE", "1, Main St, COLOMBO 03", " A", None, None, None),
    (4, "Spice Gardens", "Garden", None, "A", "   ", None, None),
    (5, "Spice Gardens", "Garden", None, "B", "N/A", None, None),
    (6, None, None, None, None, None, None, None),
    (7, "Travel Agents", "\tTabbed", "x, Kandy", "A", "Varandel", None, None),
    (8, "Travel Agents", "Tabbed", "x, Kandy", "A", "Varandel", None, None),
    (0, None, None, None, "B", "Z", None, None),
]


def _listings(spark):
    return spark.createDataFrame(ROWS, LISTINGS)


def test_normalize(spark):
    out = {r.row_no: r for r in cat.normalize_listings(_listings(spark)).collect()}
    assert out[2].name == "Palm Cafe" and out[2].type == "Restaurants" and out[2].district == "Other"
    assert out[3].grade == " A" and out[3].district == "Unknown"
    assert out[4].district == "" and out[5].district == "N/A"
    assert out[1].grade == "Unrated"
    assert out[7].name == "\tTabbed"


def test_dedupe_keeps_smallest_row_and_counts_copies(spark):
    got = {r.row_no: r.copies for r in cat.survivors(_listings(spark)).collect()}
    # (Palm Cafe, addr): rows 1, 2; PALM CAFE separate; Garden/NULL: 4, 5; NULL/NULL: 0, 6; tabbed differs
    assert got == {1: 2, 3: 1, 4: 2, 0: 2, 7: 1, 8: 1}


def test_clean_places_ids_and_survivor_fields(spark):
    places = cat.clean_places(_listings(spark)).orderBy("place_id").collect()
    assert [p.place_id for p in places] == list(range(1, len(places) + 1))
    keys = [(p.name, p.address) for p in places]
    assert keys[0] == (None, None)
    assert keys == sorted(keys, key=lambda k: ((k[0] is not None, k[0] or ""), (k[1] is not None, k[1] or "")))
    palm = [p for p in places if p.name == "Palm Cafe"][0]
    assert palm.aga_division == "a" and palm.grade == "Unrated" and palm.city == "Colombo"
    garden = [p for p in places if p.name == "Garden"][0]
    assert garden.grade == "A" and garden.city == "Unknown" and garden.tags == ["garden", "spice-gardens"]


def test_listing_counts(spark):
    row = cat.listing_counts(_listings(spark)).first()
    assert (row.raw_rows, row.clean_rows) == (9, 6)


def test_numbering_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5003).alias("k"), F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 13).alias("g")
    )
    order = [F.col("g").asc_nulls_first(), F.col("k").asc()]
    runs = []
    for parts in (1, 3, 17):
        numbered = number_rows(base.repartition(parts), order, id_col="n")
        runs.append(sorted((r.n, r.g, r.k) for r in numbered.collect()))
    assert runs[0] == runs[1] == runs[2]
    assert [n for n, _, _ in runs[0]] == list(range(1, 5001))
    keys = [((g is not None, g or 0), k) for _, g, k in runs[0]]
    assert keys == sorted(keys)


def test_rank_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 5), ("a", 2), (None, 9)], "g string, v int")
    got = {(r.g, r.v): r.position for r in rank_within(df, "g", [F.col("v").asc()]).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("a", 3): 3, ("b", 5): 1, (None, 9): 1}


def test_no_single_task_window_over_the_catalogue(spark, sf01):
    from placecraft.plans import jobs

    df = jobs.clean_places(spark, sf01)
    plan = jobs.cleaned(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    # The only single-partition exchange numbers the per-partition sizes, not the catalogue rows.
    assert plan.count("SinglePartition") <= 1
    assert df.count() > 0


def test_clean_places_does_not_depend_on_partitioning(spark, odd):
    from placecraft.plans import jobs

    listings = jobs.listings(spark, odd)
    a = sorted(map(repr, cat.clean_places(listings).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = sorted(map(repr, cat.clean_places(listings.repartition(11)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
