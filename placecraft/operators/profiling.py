"""Catalogue profiles: grouped counts, rankings, the district matrix and KPIs.

Every profile is a grouped count with partial (map-side) aggregation, so the
district that holds most of the catalogue costs one row per task before the
shuffle.  Full rankings are numbered with ``number_rows`` (no single-task
window); top-N lists use ``orderBy(...).limit(n)``, which Spark runs as a
per-task top-N followed by a merge of N rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placecraft.operators.numbering import number_rows


def tally(places: DataFrame) -> DataFrame:
    """Places by (district, type, grade), counted in ``tallied``.

    Profiles by these columns take the catalogue or its tally; the tally is
    small, so many profiles cost one scan.
    """
    return places.groupBy("district", "type", "grade").agg(F.count(F.lit(1)).alias("tallied"))


def rows_of(df: DataFrame, which: Column | None = None) -> Column:
    """How many places ``df`` stands for, or those of them that meet ``which``."""
    each = F.col("tallied") if "tallied" in df.columns else F.lit(1)
    total = F.sum(each if which is None else F.when(which, each).otherwise(F.lit(0)))
    return F.coalesce(total, F.lit(0)).cast("long")


def _ranked(counts: DataFrame, order, value_cols: list[str], count_col: str = "places") -> DataFrame:
    numbered = number_rows(counts, order, id_col="position", materialize=False)
    return numbered.select("position", *value_cols, count_col)


def type_distribution(places: DataFrame) -> DataFrame:
    """Places per type (NULL type its own group), largest first, ties by type, NULL last."""
    counts = places.groupBy("type").agg(rows_of(places).alias("places"))
    return _ranked(counts, [F.desc("places"), F.col("type").asc_nulls_last()], ["type"])


def grade_distribution(places: DataFrame) -> DataFrame:
    """Places per grade, largest first, ties by grade."""
    counts = places.groupBy("grade").agg(rows_of(places).alias("places"))
    return _ranked(counts, [F.desc("places"), F.col("grade").asc_nulls_last()], ["grade"])


def grade_by_type(places: DataFrame) -> DataFrame:
    """Counts of observed (type, grade) pairs, by type, then count descending, then grade."""
    counts = places.groupBy("type", "grade").agg(rows_of(places).alias("places"))
    order = [F.col("type").asc_nulls_last(), F.desc("places"), F.col("grade").asc_nulls_last()]
    return _ranked(counts, order, ["type", "grade"])


def top_counts(df: DataFrame, col: str, top_n: int, label: str | None = None) -> DataFrame:
    """The ``top_n`` most frequent values of ``col``, ties by value, with a 1-based position."""
    label = label or col
    counts = df.groupBy(col).agg(rows_of(df).alias("places"))
    top = counts.orderBy(F.desc("places"), F.col(col).asc_nulls_last()).limit(top_n)
    # The top list holds at most top_n rows, so ranking it in one window is bounded.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("places"), F.col(col).asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), F.col(col).alias(label), "places"
    )


def district_distribution(places: DataFrame, top_n: int = 15) -> DataFrame:
    """Districts with the most places, top ``top_n``."""
    return top_counts(places, "district", top_n)


def tag_frequency(places: DataFrame, top_n: int = 15) -> DataFrame:
    """Tags carried by the most places, top ``top_n``; each place counts once per tag."""
    tags = places.select(F.explode(F.array_distinct("tags")).alias("tag")).where(F.length("tag") > 0)
    return top_counts(tags, "tag", top_n)


def district_type_counts(places: DataFrame) -> DataFrame:
    """Places and grade-A places per observed (district, type) pair."""
    return places.groupBy("district", "type").agg(
        rows_of(places).alias("places"),
        rows_of(places, F.col("grade") == F.lit("A")).alias("grade_a"),
    )


def district_grade_counts(places: DataFrame) -> DataFrame:
    """Total and grade-A places per district (grade exactly ``A``)."""
    return places.groupBy("district").agg(
        rows_of(places).alias("total"),
        rows_of(places, F.col("grade") == F.lit("A")).alias("grade_a_count"),
    )


def _dominant(pairs: DataFrame) -> DataFrame:
    # The smallest (-count, type is NULL, type) wins: most places, then type
    # ascending with NULL last.
    best = F.min(
        F.struct(
            (-F.col("places")).alias("neg"),
            F.col("type").isNull().alias("null_type"),
            F.col("type").alias("type"),
            F.col("places").alias("places"),
        )
    )
    return pairs.groupBy("district").agg(
        best.alias("_best"),
        F.sum("places").alias("total"),
        F.sum("grade_a").alias("grade_a_count"),
    )


def dominant_type(places: DataFrame) -> DataFrame:
    """Each district's most frequent type: exactly one row per district."""
    return _dominant(district_type_counts(places)).select(
        "district", F.col("_best.type").alias("dominant_type"), F.col("_best.places").alias("places")
    )


def district_summary(places: DataFrame) -> DataFrame:
    """Total, dominant type and grade-A count per district, largest first.

    Two stacked aggregates (by district and type, then by district) replace
    three aggregates and two joins.
    """
    return summary_of_counts(district_type_counts(places))


def summary_of_counts(pairs: DataFrame) -> DataFrame:
    """The district summary of places counted by district and type."""
    summary = _dominant(pairs).select(
        "district",
        F.col("total").cast("long").alias("total"),
        F.col("_best.type").alias("dominant_type"),
        F.col("grade_a_count").cast("long").alias("grade_a_count"),
    )
    numbered = number_rows(
        summary, [F.desc("total"), F.col("district").asc_nulls_last()], id_col="position", materialize=False
    )
    return numbered.select("position", "district", "total", "dominant_type", "grade_a_count")


def district_profile(places: DataFrame) -> DataFrame:
    """Long form of the district-by-type matrix: every (district, type) pair, 0 for gaps.

    The result is districts times types by definition.  Spark sends the
    smaller side (the handful of types) to every task when its measured size
    is under the broadcast threshold and uses a partitioned product
    otherwise.
    """
    observed = places.groupBy("district", "type").agg(rows_of(places).alias("places")).alias("o")
    districts = observed.select(F.col("district").alias("g_district")).distinct()
    types = observed.select(F.col("type").alias("g_type")).distinct()
    grid = districts.crossJoin(types)
    matched = grid.join(
        observed,
        (F.col("g_district") == F.col("o.district")) & F.col("g_type").eqNullSafe(F.col("o.type")),
        "left",
    )
    return matched.select(
        F.col("g_district").alias("district"),
        F.col("g_type").alias("type"),
        F.coalesce(F.col("o.places"), F.lit(0)).alias("places"),
    )


def headline_kpis(places: DataFrame) -> DataFrame:
    """One row: places, districts, and the top type with its count."""
    per_type = places.groupBy("type").agg(rows_of(places).alias("places"))
    top = per_type.agg(
        F.sum("places").cast("long").alias("n_places"),
        F.min(
            F.struct(
                (-F.col("places")).alias("neg"),
                F.col("type").isNull().alias("null_type"),
                F.col("type").alias("type"),
                F.col("places").alias("places"),
            )
        ).alias("_best"),
    )
    n_districts = places.agg(F.count_distinct("district").alias("n_districts"))
    return top.crossJoin(n_districts).select(
        F.coalesce("n_places", F.lit(0)).alias("n_places"),
        "n_districts",
        F.col("_best.type").alias("top_type"),
        F.col("_best.places").alias("top_type_places"),
    )


def chart_series(places: DataFrame) -> DataFrame:
    """Label and value series for the top 6 types, top 8 tags and top 15 districts."""
    types = top_counts(places, "type", 6, "label").select(F.lit("types").alias("chart"), "*")
    tags = tag_frequency(places, 8).select(F.lit("tags").alias("chart"), "position", F.col("tag").alias("label"), "places")
    districts = district_distribution(places, 15).select(
        F.lit("districts").alias("chart"), "position", F.col("district").alias("label"), "places"
    )
    return types.unionByName(tags).unionByName(districts).withColumnRenamed("places", "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), built on the cleaned-catalogue CTEs.

from placecraft.operators.catalogue import CLEAN_PLACES_CTES as _PLACES

TYPE_DISTRIBUTION_SQL = "WITH " + _PLACES + """
SELECT CAST(row_number() OVER (ORDER BY places DESC, type ASC NULLS LAST) AS INTEGER) AS position, type, places
FROM (SELECT type, count(*) AS places FROM places GROUP BY type)
"""

GRADE_DISTRIBUTION_SQL = "WITH " + _PLACES + """
SELECT CAST(row_number() OVER (ORDER BY places DESC, grade ASC NULLS LAST) AS INTEGER) AS position, grade, places
FROM (SELECT grade, count(*) AS places FROM places GROUP BY grade)
"""

DISTRICT_DISTRIBUTION_SQL = "WITH " + _PLACES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY places DESC, district ASC NULLS LAST) AS INTEGER) AS position, district, places
  FROM (SELECT district, count(*) AS places FROM places GROUP BY district))
WHERE position <= 15
"""

GRADE_BY_TYPE_SQL = "WITH " + _PLACES + """
SELECT CAST(row_number() OVER (ORDER BY type ASC NULLS LAST, places DESC, grade ASC NULLS LAST) AS INTEGER) AS position,
       type, grade, places
FROM (SELECT type, grade, count(*) AS places FROM places GROUP BY type, grade)
"""

TAG_FREQUENCY_SQL = "WITH " + _PLACES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY places DESC, tag ASC) AS INTEGER) AS position, tag, places
  FROM (SELECT tag, count(*) AS places FROM (SELECT unnest(tags) AS tag FROM places) WHERE length(tag) > 0 GROUP BY tag))
WHERE position <= 15
"""

DISTRICT_GRADE_COUNTS_SQL = "WITH " + _PLACES + """
SELECT district, count(*) AS total, count(*) FILTER (WHERE grade = 'A') AS grade_a_count FROM places GROUP BY district
"""

DOMINANT_TYPE_SQL = "WITH " + _PLACES + """
SELECT district, type AS dominant_type, places FROM (
  SELECT district, type, places,
         row_number() OVER (PARTITION BY district ORDER BY places DESC, type ASC NULLS LAST) AS rn
  FROM (SELECT district, type, count(*) AS places FROM places GROUP BY district, type))
WHERE rn = 1
"""

DISTRICT_SUMMARY_SQL = "WITH " + _PLACES + """,
d AS (SELECT district, count(*) AS total, count(*) FILTER (WHERE grade = 'A') AS grade_a_count FROM places GROUP BY district),
t AS (SELECT district, type, row_number() OVER (PARTITION BY district ORDER BY places DESC, type ASC NULLS LAST) AS rn
      FROM (SELECT district, type, count(*) AS places FROM places GROUP BY district, type))
SELECT CAST(row_number() OVER (ORDER BY d.total DESC, d.district ASC) AS INTEGER) AS position,
       d.district, d.total, t.type AS dominant_type, d.grade_a_count
FROM d LEFT JOIN t ON t.district = d.district AND t.rn = 1
"""

DISTRICT_PROFILE_SQL = "WITH " + _PLACES + """,
c AS (SELECT district, type, count(*) AS places FROM places GROUP BY district, type)
SELECT ds.district, ts.type, coalesce(c.places, 0) AS places
FROM (SELECT DISTINCT district FROM places) ds
CROSS JOIN (SELECT DISTINCT type FROM places) ts
LEFT JOIN c ON c.district = ds.district AND c.type IS NOT DISTINCT FROM ts.type
"""

HEADLINE_KPIS_SQL = "WITH " + _PLACES + """,
t AS (SELECT type, count(*) AS places FROM places GROUP BY type ORDER BY places DESC, type ASC NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM places) AS n_places, (SELECT count(DISTINCT district) FROM places) AS n_districts,
       (SELECT type FROM t) AS top_type, (SELECT places FROM t) AS top_type_places
"""

CHART_SERIES_SQL = "WITH " + _PLACES + """,
ty AS (SELECT row_number() OVER (ORDER BY places DESC, type ASC NULLS LAST) AS position, type AS label, places AS value
       FROM (SELECT type, count(*) AS places FROM places GROUP BY type)),
tg AS (SELECT row_number() OVER (ORDER BY places DESC, tag ASC) AS position, tag AS label, places AS value
       FROM (SELECT tag, count(*) AS places FROM (SELECT unnest(tags) AS tag FROM places) WHERE length(tag) > 0 GROUP BY tag)),
di AS (SELECT row_number() OVER (ORDER BY places DESC, district ASC) AS position, district AS label, places AS value
       FROM (SELECT district, count(*) AS places FROM places GROUP BY district))
SELECT 'types' AS chart, CAST(position AS INTEGER) AS position, label, value FROM ty WHERE position <= 6
UNION ALL SELECT 'tags', CAST(position AS INTEGER), label, value FROM tg WHERE position <= 8
UNION ALL SELECT 'districts', CAST(position AS INTEGER), label, value FROM di WHERE position <= 15
"""
