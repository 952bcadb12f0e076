"""Change-feed merge: any batching and any restart give the same catalogue."""

import pytest
from pyspark.sql import functions as F

from placecraft.operators import changes as ch
from placecraft.operators.profiling import district_summary
from placecraft.plans import jobs
from placecraft.plans.incremental import apply_changes_incrementally, refresh_district_summary
from placecraft.sources.tables import read_table

from helpers import same_rows


def test_batches_and_restart_match_one_shot(spark, sf01, scratch):
    listings = jobs.listings(spark, sf01)
    feed = read_table(spark, sf01, "listing_changes")
    state = f"{scratch}/state"
    apply_changes_incrementally(spark, listings, feed, state, batch_ids=150, max_batches=2)
    resumed = apply_changes_incrementally(spark, listings, feed, state, batch_ids=150)
    equal, a, b = same_rows(resumed, ch.MERGED_CATALOGUE_SQL, sf01)
    assert equal, (list(a.items())[:3], list(b.items())[:3])
    commits = spark.read.parquet(f"{state}/commits").count()
    assert commits >= 4


def test_reapplying_a_batch_changes_nothing(spark, sf001):
    listings = jobs.listings(spark, sf001)
    feed = read_table(spark, sf001, "listing_changes")
    once = ch.merge_changes(ch.initial_state(listings), feed)
    twice = ch.merge_changes(once, feed)
    assert sorted(map(repr, ch.publish(once).collect())) == sorted(map(repr, ch.publish(twice).collect()))


def test_as_of_before_every_change_is_the_clean_catalogue(spark, sf001):
    listings = jobs.listings(spark, sf001)
    feed = read_table(spark, sf001, "listing_changes")
    early = ch.catalogue_as_of(listings, feed, "2000-01-01T00:00:00Z")
    assert sorted(map(repr, early.collect())) == sorted(map(repr, jobs.cleaned(spark, sf001).collect()))


@pytest.mark.parametrize("as_of", ["2025-12-31 00:00:00", "2026-04-15 12:30:00", "2027-02-01 00:00:00"])
def test_as_of_matches_sql_at_several_times(spark, sf001, as_of):
    listings = jobs.listings(spark, sf001)
    feed = read_table(spark, sf001, "listing_changes")
    got = ch.catalogue_as_of(listings, feed, as_of.replace(" ", "T") + "Z")
    equal, a, b = same_rows(got, ch.catalogue_as_of_sql(as_of), sf001)
    assert equal, (list(a.items())[:3], list(b.items())[:3])


@pytest.mark.parametrize("shift, stretch", [(-10_000_000, 1), (10_000_000, 1), (-50, 1_000_000)])
def test_any_change_ids_match_one_shot(spark, sf001, scratch, shift, stretch):
    listings = jobs.listings(spark, sf001)
    feed = read_table(spark, sf001, "listing_changes")
    moved = feed.withColumn("change_id", (feed["change_id"] + shift) * stretch)
    state = f"{scratch}/state"
    got = apply_changes_incrementally(spark, listings, moved, state, batch_ids=40 * stretch)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, ch.apply_listing_changes(listings, feed).collect()))
    ids = moved.select("change_id").distinct().count()
    assert spark.read.parquet(f"{state}/commits").count() <= ids // 20 + 2


def test_summary_equals_a_new_count_after_every_batch(spark, sf001, scratch):
    listings = jobs.listings(spark, sf001)
    feed = read_table(spark, sf001, "listing_changes")
    state, size = f"{scratch}/summary", 30
    low = feed.agg(F.min("change_id")).first()[0]
    for k in range(3):
        got = refresh_district_summary(spark, listings, feed, state, size, max_batches=1)
        seen = feed.where(F.col("change_id") < low + size * (k + 1))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, district_summary(ch.apply_listing_changes(listings, seen)).collect()))
    rest = refresh_district_summary(spark, listings, feed, state, 1000)
    again = refresh_district_summary(spark, listings, feed, state, 1000)
    equal, a, b = same_rows(again, ch.CHANGED_DISTRICT_SUMMARY_SQL, sf001)
    assert equal and sorted(rest.collect()) == sorted(again.collect()), (a, b)


def test_versions_in_many_rows_give_the_same_ratings(spark, sf001, monkeypatch):
    monkeypatch.setattr(ch, "VERSIONS_PER_ROW", 1)
    equal, a, b = same_rows(jobs.ratings_with_place_version(spark, sf001), ch.RATINGS_WITH_PLACE_VERSION_SQL, sf001)
    assert equal, (list(a.items())[:3], list(b.items())[:3])
