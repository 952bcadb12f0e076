"""Similar places, lists for new users, rekeyed ratings, place history and tuning, against brute force."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placecraft.operators import changes as ch
from placecraft.operators.ratings import preference_lists
from placecraft.plans import jobs
from placecraft.sources.tables import read_table


@pytest.fixture(scope="module")
def places(spark, sf001):
    return jobs.cleaned(spark, sf001).collect()


@pytest.fixture(scope="module")
def rated(spark, sf001):
    return Counter(r.place_id for r in jobs.valid(spark, sf001).select("place_id").collect())


def test_similar_places_equal_brute_force(spark, sf001, places, rated):
    got = defaultdict(list)
    for r in jobs.similar_places(spark, sf001).orderBy("place_id", "position").collect():
        got[r.place_id].append((r.position, r.similar_place_id, r.similarity))
    tags = {p.place_id: set(p.tags) - {""} for p in places}
    for p in places[::3]:
        mine, found = tags[p.place_id], []
        for o in places:
            both = len(mine & tags[o.place_id])
            if both and o.place_id != p.place_id:
                share = both / len(mine | tags[o.place_id])
                found.append((-share, o.district != p.district, -rated[o.place_id], o.place_id))
        want = [(i + 1, x[3], -x[0]) for i, x in enumerate(sorted(found)[:10])]
        assert got[p.place_id] == want


def test_lists_for_new_users_equal_brute_force(spark, sf001, places, rated):
    got = defaultdict(list)
    for r in jobs.recommend_for_new_users(spark, sf001).orderBy("user_id", "position").collect():
        got[r.user_id].append((r.weight, r.ratings, r.place_id))
    raters = {r.user_id for r in jobs.valid(spark, sf001).select("user_id").distinct().collect()}
    fresh = [u for u in preference_lists(jobs.users(spark, sf001)).collect() if u.user_id not in raters]
    # Made-up users with nothing known are among them where the table has some.
    assert set(got) == {u.user_id for u in fresh}
    for u in fresh:
        prefs = set(u.prefs or [])
        scored = [
            (1 + 3 * (p.type in prefs) + 2 * (u.home_district is not None and p.district == u.home_district) + (p.grade == "A"), rated[p.place_id], p.place_id)
            for p in places
        ]
        assert got[u.user_id] == sorted(scored, key=lambda x: (-x[0], -x[1], x[2]))[:10]


@pytest.mark.parametrize("as_of", ["2026-02-01 00:00:00", "2026-07-01 00:00:00", "2027-03-01 00:00:00"])
def test_history_gives_the_catalogue_at_any_time(spark, sf001, as_of):
    listings, feed = jobs.listings(spark, sf001), read_table(spark, sf001, "listing_changes")
    history, at = ch.place_history(listings, feed), F.lit(f"{as_of}Z").cast("timestamp")
    then = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    want = ch.catalogue_as_of(listings, feed, f"{as_of}Z").drop("place_id")
    assert Counter(map(repr, then.select(want.columns).collect())) == Counter(map(repr, want.collect()))
    assert history.where("valid_to <= valid_from").count() == 0


def test_rekeyed_ratings_follow_their_place(spark, sf001, places):
    merged = {(p.name, p.address): p.place_id for p in jobs.apply_listing_changes(spark, sf001).collect()}
    moved = {p.place_id: merged.get((p.name, p.address)) for p in places}
    valid = jobs.valid(spark, sf001).collect()
    want = Counter(repr((r.user_id, moved[r.place_id], r.rating, r.rated_at, r.received_at)) for r in valid if moved.get(r.place_id))
    result = jobs.rekey_ratings(spark, sf001)
    assert Counter(repr(tuple(r)) for r in result.collect()) == want
    folder = result.inputFiles()[0].rsplit("/", 2)[0]
    aside = spark.read.parquet(f"{folder}/table=set_aside")
    assert aside.count() + sum(want.values()) == len(valid)
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"unknown_place", "removed_place"}
