"""Faults of delivered listings that would spoil the published catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placecraft.functions.text import city_from_address, strip_space, trim_spaces
from placecraft.operators.catalogue import KEY, normalize_listings

GRADES = ["A", "B", "C", "Unrated"]
DETAILS = ["type", "grade", "district", "aga_division", "ps_mc_uc"]


def _blank(column: str) -> Column:
    return F.coalesce(strip_space(F.col(column)) == "", F.lit(True))


def _own_faults() -> Column:
    """The faults that a raw row shows by itself."""
    faults = {
        "no_name": _blank("name"),
        "no_address": _blank("address"),
        "no_type": _blank("type"),
        "no_district": _blank("district") | (trim_spaces(F.col("district")) == "N/A"),
        "unknown_grade": ~F.col("grade").isin(GRADES),
        "no_city": ~_blank("address") & (city_from_address(F.col("address")) == "Unknown"),
    }
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))


def contradicting_copies(listings: DataFrame) -> DataFrame:
    """``row_no`` of every row whose place is also listed with other details.

    Each task passes on two rows of a place at most, and only places with
    contradictions are joined with their rows.
    """
    rows = normalize_listings(listings).select("row_no", *KEY, F.struct(*DETAILS).alias("details"))
    places = rows.groupBy(*KEY).agg(F.min("details").alias("least"), F.max("details").alias("most"))
    torn = places.where(~F.col("least").eqNullSafe(F.col("most"))).select(*KEY).alias("p")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in KEY]
    return rows.drop("details").alias("r").join(torn, same, "left_semi").select("row_no")


def audit_listings(listings: DataFrame) -> DataFrame:
    """One (row_no, fault) row for each fault of each raw row; rows without faults don't appear.

    A missing name, address, type or district, a grade that isn't known, an
    address without a city, and copies of one place with different details.
    """
    own = listings.select("row_no", F.explode(_own_faults()).alias("fault"))
    return own.unionByName(contradicting_copies(listings).withColumn("fault", F.lit("contradicting_copy")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

from placecraft.operators.catalogue import NORMALIZED_LISTINGS_SQL, city_sql, strip_sql

LISTING_FAULTS_SQL = f"""
WITH plain AS (
  SELECT *, coalesce({strip_sql('name')}, '') = '' AS bare_name, coalesce({strip_sql('address')}, '') = '' AS bare_address,
         coalesce({strip_sql('type')}, '') = '' AS bare_type, coalesce({strip_sql('district')}, '') = '' AS bare_district
  FROM listings),
norm AS ({NORMALIZED_LISTINGS_SQL}),
torn AS (
  SELECT name, address FROM (SELECT DISTINCT name, address, type, grade, district, aga_division, ps_mc_uc FROM norm)
  GROUP BY name, address HAVING count(*) > 1)
SELECT row_no, 'no_name' AS fault FROM plain WHERE bare_name
UNION ALL SELECT row_no, 'no_address' FROM plain WHERE bare_address
UNION ALL SELECT row_no, 'no_type' FROM plain WHERE bare_type
UNION ALL SELECT row_no, 'no_district' FROM plain WHERE bare_district OR trim(district, ' ') = 'N/A'
UNION ALL SELECT row_no, 'unknown_grade' FROM plain WHERE grade NOT IN ('A', 'B', 'C', 'Unrated')
UNION ALL SELECT row_no, 'no_city' FROM plain WHERE NOT bare_address AND {city_sql("trim(address, ' ')")} = 'Unknown'
UNION ALL SELECT row_no, 'contradicting_copy' FROM norm n JOIN torn t
  ON n.name IS NOT DISTINCT FROM t.name AND n.address IS NOT DISTINCT FROM t.address
"""
