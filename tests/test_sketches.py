"""Approximate answers stay within their stated error bounds."""

from pyspark.sql import functions as F

from placecraft.operators import ratings as rt
from placecraft.plans import jobs


def test_distinct_raters_within_bounds(spark, sf01):
    valid = jobs.valid(spark, sf01)
    exact = {r.place_id: r.n for r in valid.groupBy("place_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.place_id: r.raters_estimate for r in rt.approx_distinct_raters(valid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - n) <= 0.25 * n for p, n in exact.items())
    big = [p for p, n in exact.items() if n >= 1000]
    if big:
        assert sum(abs(approx[p] - exact[p]) / exact[p] for p in big) / len(big) <= 0.05


def test_quantiles_rank_rule(spark, sf01):
    valid = jobs.valid(spark, sf01)
    places = jobs.cleaned(spark, sf01)
    got = {r.type: r for r in rt.rating_quantiles(valid, places).collect()}
    values = {}
    for r in valid.join(places.select(F.col("place_id").cast("long").alias("place_id"), "type"), "place_id").collect():
        values.setdefault(r.type, []).append(r.rating)
    assert set(got) == set(values)
    for t, vs in values.items():
        n = len(vs)
        assert got[t].ratings == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_popular_places_rule(spark, sf01):
    valid = jobs.valid(spark, sf01)
    total = valid.count()
    counts = {r.place_id: r.n for r in valid.groupBy("place_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.place_id: r.estimated_ratings for r in rt.popular_places(valid).collect()}
    assert all(p in got for p, n in counts.items() if n >= 0.01 * total)
    assert all(counts[p] >= 0.005 * total and abs(got[p] - counts[p]) <= 0.005 * total for p in got)
