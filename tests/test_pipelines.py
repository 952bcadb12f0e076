"""End-to-end pipelines: preparation is reproducible, stages resume after a stop."""

from pyspark.sql import functions as F

from placecraft.plans import jobs
from placecraft.plans.pipelines import analytics_report, prepare_datasets, prepared_table, read_report, run_all_stages


def test_prepare_is_reproducible_and_consistent(spark, sf001, scratch):
    listings = jobs.listings(spark, sf001)
    first = prepare_datasets(spark, listings, f"{scratch}/a", n_users=50, n_ratings=700).first()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        prepare_datasets(spark, listings.repartition(4), f"{scratch}/b", n_users=50, n_ratings=700)
        prepare_datasets(spark, listings, f"{scratch}/b", n_users=50, n_ratings=700)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert (first.users, first.ratings, first.raw_rows) == (50, 700, listings.count())
    for table in ("places", "users", "ratings"):
        a = sorted(map(repr, prepared_table(spark, f"{scratch}/a", table).collect()))
        b = sorted(map(repr, prepared_table(spark, f"{scratch}/b", table).collect()))
        assert a == b, table
    ratings = prepared_table(spark, f"{scratch}/a", "ratings")
    users = prepared_table(spark, f"{scratch}/a", "users")
    places = prepared_table(spark, f"{scratch}/a", "places")
    assert ratings.join(users, ratings.user_id == users.user_id, "left_anti").count() == 0
    assert ratings.join(places, "place_id", "left_anti").count() == 0


def test_report_sections(spark, sf001, scratch):
    report = analytics_report(spark, jobs.cleaned(spark, sf001), f"{scratch}/report")
    sections = {r.section: r.n for r in report.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sections["n_places"] == 1 and sections["training_cost"] == 1
    assert sections["district_distribution"] <= 15 and sections["tag_frequency"] <= 15
    assert 1 <= sections["cluster_labels"] <= 4
    assert sections["clusters"] == sections["district_summary"]

    stored = read_report(spark, f"{scratch}/report", "district_summary")
    assert stored.count() == sections["district_summary"]
    assert "PartitionFilters: [isnotnull(section" in stored._jdf.queryExecution().executedPlan().toString()


def test_replaced_input_is_read_again(spark, sf001, scratch):
    source = spark.read.parquet(f"{sf001}/listings.parquet")
    table = f"{scratch}/base/listings.parquet"
    source.write.parquet(table)
    before = jobs.clean_places(spark, f"{scratch}/base").count()
    source.orderBy("row_no").limit(100).write.mode("overwrite").parquet(table)
    after = jobs.clean_places(spark, f"{scratch}/base").count()
    assert before > 100 >= after
