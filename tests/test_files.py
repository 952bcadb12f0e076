"""CSV and JSON sinks: lossless round trips and errors for missing artefacts."""

import os

import pytest
from pyspark.sql.utils import AnalysisException

from placecraft.plans.pipelines import PLACES_SCHEMA, RECOMMENDATION_RECORD, answer_lookups, write_and_read_records

# Made-up values for the test: quotes, commas, line breaks, tabs, padding, scripts.
NASTY = [
    (1, 'say "hi", ok', "line1\nline2", "a\r\nb", "  padded  ", "", None, "\tTab\t", "Jaffna", ["a", "b-c"]),
    (2, None, "", '""', "ශ්‍රී ලංකා", "தமிழ்", "x" * 5000, ",", "Unknown", ["unknown"]),
    (3, "Café, \"Ñ\"", "a,b,c", "\\N", "null", "NULL", " ", "''", "", [""]),
]


def test_export_replaces_earlier_output(spark, scratch):
    from placecraft.plans.pipelines import export_places_csv

    first = spark.createDataFrame(NASTY[:1], PLACES_SCHEMA)
    second = spark.createDataFrame(NASTY[1:], PLACES_SCHEMA)
    export_places_csv(spark, first, f"{scratch}/export")
    back = export_places_csv(spark, second, f"{scratch}/export")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, second.collect()))


def test_records_round_trip_and_lookups(spark, scratch):
    rows = [
        (5, [(1, 10, 'Q "x"', "T", "Ñu", None, ["a"], 4.25), (2, 11, None, None, None, None, None, 3.0)]),
        (6, [(1, 12, "ශ්‍රී", "T", "C", "D", [], 1.5)]),
    ]
    df = spark.createDataFrame(rows, RECOMMENDATION_RECORD)
    write_and_read_records(spark, df.limit(1), f"{scratch}/recs", RECOMMENDATION_RECORD)
    back = write_and_read_records(spark, df, f"{scratch}/recs", RECOMMENDATION_RECORD)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    lookups = spark.createDataFrame([(1, 5, None), (2, 5, None), (3, None, None), (4, 99, None)], "lookup_id long, user_id long, requested_at timestamp")
    got = sorted((r.lookup_id, r.position) for r in answer_lookups(spark, lookups, f"{scratch}/recs", RECOMMENDATION_RECORD).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_missing_recommendations_are_an_error(spark, scratch):
    lookups = spark.createDataFrame([(1, 5, None)], "lookup_id long, user_id long, requested_at timestamp")
    with pytest.raises((AnalysisException, FileNotFoundError)):
        answer_lookups(spark, lookups, f"{scratch}/nothing-here", RECOMMENDATION_RECORD).collect()
