"""Shifts of rating levels, weights of raters and delivery delays against plain computations."""

import datetime
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from placecraft.operators.shifts import rating_shifts
from placecraft.sources.tables import RATINGS

START = datetime.datetime(2026, 3, 1)
HALF_POINTS = [x / 2 for x in range(2, 11)]


def best_split(rows, at_least):
    """The split of one place's (time, rating) rows with the least error, in exact fractions."""
    def error(part):
        return sum(r * r for r in part) - sum(part) ** 2 / Fraction(len(part))

    rows = [(t, Fraction(r)) for t, r in rows]
    found = []
    for moment in sorted({t for t, _ in rows}):
        before, after = [r for t, r in rows if t < moment], [r for t, r in rows if t >= moment]
        if min(len(before), len(after)) >= at_least:
            found.append((error(before) + error(after), moment, len(before), len(after)))
    if found:
        least, whole = min(found), error([r for _, r in rows])
        if whole > least[0] and (whole - least[0]) * (len(rows) - 2) >= 9 * least[0]:
            return least[1:]
    return None


def test_shifts_equal_all_splits_tried(spark):
    # Made-up ratings: some places change their level, some have few moments, many ties or no change at all.
    draw = random.Random(5)
    rows = []
    for place in range(60):
        size, moments, change = draw.choice([4, 8, 15, 40]), draw.choice([3, 10, 5000]), draw.choice([0, 0, 1, 3])
        for user in range(size):
            minute = draw.randrange(moments) * 7
            low = change if minute > moments * 3 else 0
            rows.append((user, place, float(draw.choice([1, 1.5, 2]) + low), START + datetime.timedelta(minutes=minute), START))
    rows += rows[:50]  # copies
    rows += [(1, 3, 5.0, None, START)] * 2
    expected, places = {}, defaultdict(list)
    for _, place, rating, at, _ in {r for r in rows if r[3]}:
        places[place].append((at, rating))
    for place, given in places.items():
        split = best_split(given, 4)
        if split:
            expected[place] = split
    got = {r.place_id: (r.shifted_at, r.ratings_before, r.ratings_after) for r in
           rating_shifts(spark.createDataFrame(rows, RATINGS), at_least=4).collect()}
    assert got == expected
    assert 10 < len(got) < 55
