"""Session splitting against a brute-force walk over each user's sorted ratings."""

import datetime as dt
import random

from placecraft.operators import ratings as rt


def _brute(rows, gap):
    by_user = {}
    for u, p, t in rows:
        by_user.setdefault(u, []).append((t, p))
    out = set()
    for u, events in by_user.items():
        events.sort()
        start, end, n, places = None, None, 0, set()
        for t, p in events:
            if start is not None and t - end > gap:
                out.add((u, start, end, n, len(places)))
                start, n, places = None, 0, set()
            if start is None:
                start = t
            end, n = t, n + 1
            places.add(p)
        out.add((u, start, end, n, len(places)))
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    gap = dt.timedelta(minutes=30)
    rows = []
    # Made-up rating times for the test: a dense burst, an exact 30-minute gap,
    # a long chain of 29-minute steps crossing many buckets, ties, sparse users.
    for i in range(2000):
        rows.append((1, rng.randint(1, 5), base + dt.timedelta(seconds=rng.randint(0, 1700))))
    rows += [(2, 1, base), (2, 2, base + gap), (2, 3, base + 2 * gap + dt.timedelta(microseconds=1))]
    rows += [(3, i % 4, base + i * dt.timedelta(minutes=29)) for i in range(60)]
    rows += [(4, 9, base), (4, 9, base), (4, 8, base + dt.timedelta(hours=5))]
    for u in range(5, 40):
        for _ in range(rng.randint(1, 30)):
            rows.append((u, rng.randint(1, 50), base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 3))))
    valid = spark.createDataFrame(
        [(u, p, 3.0, t, t) for u, p, t in rows],
        "user_id long, place_id long, rating double, rated_at timestamp, received_at timestamp",
    )
    got = {
        (r.user_id, r.session_start, r.session_end, r.ratings, r.places)
        for r in rt.rating_sessions(valid).collect()
    }
    assert got == _brute(rows, gap)


def _made_up_ratings(spark, n):
    at = "timestamp_seconds(1770000000 + id * 600)"
    return spark.range(n).selectExpr(
        "id % 7 AS user_id", "id % 11 AS place_id", "3.0D AS rating", f"{at} AS rated_at", f"{at} AS received_at"
    )


def test_sessions_shuffle_the_ratings_once(spark, capsys):
    rt.rating_sessions(rt.valid_ratings(_made_up_ratings(spark, 500)), n_rows=500).explain()
    plan = capsys.readouterr().out
    # The ratings by pair, then their summaries by bucket and by user.
    assert plan.count("Exchange hashpartitioning") == 3


def test_more_ratings_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rt, "ROWS_PER_TASK", 10)
    valid = rt.valid_ratings(_made_up_ratings(spark, 500))
    assert valid.rdd.getNumPartitions() == 50
    assert valid.count() == 500


def test_shifts_deal_more_ratings_to_more_tasks(spark, monkeypatch, capsys):
    from placecraft.operators.shifts import rating_shifts

    monkeypatch.setattr(rt, "ROWS_PER_TASK", 10)
    rating_shifts(_made_up_ratings(spark, 500)).explain()
    assert ", 50), REPARTITION_BY_NUM" in capsys.readouterr().out
