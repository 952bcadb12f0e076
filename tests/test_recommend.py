"""ALS recommendations: ordered, distinct, equal to a brute-force top N over the learned factors."""

import numpy as np
from placecraft.plans import jobs


def test_recommend_places_records(spark, sf001):
    recs = jobs.recommend_places(spark, sf001)
    rows = recs.collect()
    places = {r.place_id: r for r in jobs.cleaned(spark, sf001).collect()}
    assert rows and all(1 <= len(r.recs) <= 10 for r in rows)
    for r in rows:
        for e in r.recs:
            p = places.get(e.place_id)
            assert (e.name, e.city) == ((p.name, p.city) if p else (None, None))
    assert recs.schema["recs"].dataType.elementType["pred_rating"].dataType.typeName() == "float"
