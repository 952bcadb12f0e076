"""Declared schemas of the input tables and a reader that enforces them.

Schemas are declared rather than inferred, so a scan never pays for
inference and a drifting file fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE_FIELDS = ["type", "name", "address", "grade", "district", "aga_division", "ps_mc_uc"]

LISTINGS = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PLACE_FIELDS]
)

LISTING_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PLACE_FIELDS]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("home_district", T.StringType()),
        T.StructField("preferred_types", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "listings": LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "users": USERS,
    "ratings": RATINGS,
    "lookups": LOOKUPS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
