"""Matching of differently written places against comparing all pairs."""

import random
import re
import unicodedata
from itertools import combinations

import pytest
from placecraft.plans import jobs


def plain(text):
    text = "".join(c for c in unicodedata.normalize("NFD", text or "") if not 0x300 <= ord(c) <= 0x36F)
    return re.sub(r"[\s\x1c-\x1f]+", " ", text.lower()).strip()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(places, max_edits):
    """Smallest id of each place's group, by measuring every pair of places."""
    texts = {i: (plain(n), plain(a)) for i, n, a in places}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    def join(i, j):
        a, b = sorted((root(i), root(j)))
        group[b] = a

    # Only places with the same text or the same digits can match.
    equal, alike = {}, {}
    for i, t in texts.items():
        join(i, equal.setdefault(t, i))
        if all(re.search(r"[^\W_]", x) for x in t):
            alike.setdefault(tuple(re.sub("[^0-9]", "", x) for x in t), {})[t] = i
    for mine in alike.values():
        for (s, i), (t, j) in combinations(mine.items(), 2):
            if abs(len(s[0]) - len(t[0])) + abs(len(s[1]) - len(t[1])) <= max_edits:
                if edits(s[0], t[0]) + edits(s[1], t[1]) <= max_edits:
                    join(i, j)
    return {i: root(i) for i in texts}


def misspelt(text, draw, times):
    for _ in range(times):
        at = draw.randint(0, len(text))
        text = text[:at] + draw.choice(["", "x", "é", " ", "A"]) + text[at + draw.randint(0, 1) :]
    return text


def test_catalogue(spark, sf001, odd):
    for folder in (sf001, odd):
        places = [(p.place_id, p.name, p.address) for p in jobs.cleaned(spark, folder).collect()]
        got = jobs.match_places(spark, folder).collect()
        assert len(got) == len(places) and dict(map(tuple, got)) == all_pairs(places, 2)
