"""Column rules for rating rows and UTC calendar arithmetic on timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Reasons a rating row is quarantined, in the order they are checked.
REASONS = ["missing_place", "missing_rating", "not_a_number", "out_of_range", "off_grid"]


def invalid_reason(place_id: Column, rating: Column) -> Column:
    """First failing check of a rating row, or NULL when the row is usable."""
    return (
        F.when(place_id.isNull(), F.lit("missing_place"))
        .when(rating.isNull(), F.lit("missing_rating"))
        .when(F.isnan(rating), F.lit("not_a_number"))
        .when((rating < F.lit(1.0)) | (rating > F.lit(5.0)), F.lit("out_of_range"))
        .when(rating * F.lit(2.0) != F.floor(rating * F.lit(2.0)), F.lit("off_grid"))
    )


def is_valid(place_id: Column, rating: Column) -> Column:
    """The same checks as :func:`invalid_reason`, written as a conjunction the scan can push down."""
    return (
        place_id.isNotNull()
        & rating.isNotNull()
        & ~F.isnan(rating)
        & (rating >= F.lit(1.0))
        & (rating <= F.lit(5.0))
        & (rating * F.lit(2.0) == F.floor(rating * F.lit(2.0)))
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
