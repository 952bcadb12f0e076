"""Places liked by the same users: every plan gives the lists of the plain count of all pairs."""

import random

import pytest

from placecraft.operators.corating import co_rated_places, counted_pairs


@pytest.fixture(scope="module")
def made_up_ratings(spark):
    # Made-up ratings: a few users like most places, and one place is liked by nearly everyone.
    draw = random.Random(3)
    rows = []
    for user in range(150):
        share = 0.7 if user < 12 else 0.06
        rows += [(user, place, float(draw.choice([3, 4, 5, 5]))) for place in range(90) if draw.random() < share]
        rows += [(user, 1000, 5.0)] * (user % 10 > 0)
    return rows


def lists(rows, n, min_common):
    stars = {}
    for user, place, rating in rows:
        stars.setdefault((user, place), []).append(rating)
    fans = {}
    for (user, place), given in stars.items():
        if sum(given) / len(given) >= 4:
            fans.setdefault(place, set()).add(user)
    for place, mine in fans.items():
        found = [(len(mine & theirs), len(theirs), other) for other, theirs in fans.items() if other != place]
        found = [x for x in found if x[0] >= min_common]
        found.sort(key=lambda x: (-x[0] * x[0] / x[1], -x[0], x[2]))
        for position, (common, size, other) in enumerate(found[:n], 1):
            yield place, position, other, common, round(common / (len(mine) * size) ** 0.5, 12)


@pytest.mark.parametrize("few_likes,piece_likes", [(100, 1000), (10, 7), (0, 1000)])
@pytest.mark.parametrize("n,min_common", [(10, 2), (3, 1)])
def test_lists_equal_brute_force(spark, made_up_ratings, few_likes, piece_likes, n, min_common):
    valid = spark.createDataFrame(made_up_ratings, "user_id long, place_id long, rating double")
    got = co_rated_places(valid, n, min_common, few_likes, piece_likes).collect()
    assert {(*r[:4], round(r[4], 12)) for r in got} == set(lists(made_up_ratings, n, min_common))


def test_no_ratings_give_no_lists(spark):
    assert co_rated_places(spark.createDataFrame([], "user_id long, place_id long, rating double")).count() == 0


def test_lists_move_instead_of_their_pairs(spark):
    lists = spark.createDataFrame([(1, [2, 3]), (1, [3]), (2, [3, 4]), (1, [3, 4])], "a long, others array<long>")
    counted = counted_pairs(lists, 2, 7)
    assert sorted(map(tuple, counted.collect())) == [(1, 3, 3)]
    assert counted._jdf.queryExecution().executedPlan().toString().split("== Initial")[0].count("Exchange") == 1
