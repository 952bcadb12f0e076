"""Cleaning, deduplication and numbering of the raw catalogue.

The chain is: trim and default every raw row (``normalize_listings``), keep
one survivor per trimmed ``(name, address)`` (``dedupe_listings``), derive
city and tags on the survivors only, and number the places 1..N in
``(name, address)`` order (``assign_place_ids``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.functions.text import city_from_address, place_tags, trim_spaces
from placecraft.operators.numbering import number_rows, rank_within

PLACE_COLUMNS = [
    "place_id", "type", "name", "address", "grade", "district",
    "aga_division", "ps_mc_uc", "city", "tags",
]

KEY = ["name", "address"]


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Trim type, name, address and district of U+0020 spaces; default district and grade.

    District: NULL becomes ``Unknown`` (a blank one becomes ``''``).  Grade:
    NULL becomes ``Unrated``; any other value is kept exactly.
    """
    return raw.withColumns(
        {
            "type": trim_spaces(F.col("type")),
            "name": trim_spaces(F.col("name")),
            "address": trim_spaces(F.col("address")),
            "district": F.coalesce(trim_spaces(F.col("district")), F.lit("Unknown")),
            "grade": F.coalesce(F.col("grade"), F.lit("Unrated")),
        }
    )


def dedupe_listings(normalized: DataFrame, order_col: str = "row_no") -> DataFrame:
    """One row per ``(name, address)``: the row with the smallest ``order_col`` wins.

    NULL keys compare equal, case matters.  ``copies`` counts the rows that
    share the key.  The aggregate is partial on the map side, so a key held
    by a large share of the rows collapses before the shuffle.
    """
    payload = [c for c in normalized.columns if c not in KEY]
    first = F.min(F.struct(*[F.col(c) for c in [order_col] + [p for p in payload if p != order_col]]))
    return normalized.groupBy(*KEY).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(*KEY, "_first.*", "copies")


def enrich_places(places: DataFrame) -> DataFrame:
    """Add ``city`` (from the address) and ``tags`` (keywords plus type slug)."""
    return places.withColumns(
        {
            "city": city_from_address(F.col("address")),
            "tags": place_tags(F.col("name"), F.col("type")),
        }
    )


def assign_place_ids(places: DataFrame) -> DataFrame:
    """Number unique ``(name, address)`` keys 1..N ascending, NULL first, in code-point order."""
    return number_rows(
        places,
        [F.col("name").asc_nulls_first(), F.col("address").asc_nulls_first()],
        id_col="place_id",
    )


def survivor_keys(listings: DataFrame) -> DataFrame:
    """Surviving ``row_no`` and ``copies`` per key, from the key columns only (a hash aggregate)."""
    keys = normalize_listings(listings).select(*KEY, "row_no")
    return keys.groupBy(*KEY).agg(F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("copies"))


def survivors(listings: DataFrame) -> DataFrame:
    """Normalized survivor rows with their ``copies`` count, before enrichment."""
    return dedupe_listings(normalize_listings(listings))


def numbered_survivors(listings: DataFrame) -> DataFrame:
    """``row_no``, ``place_id`` and ``copies`` of every surviving row; only keys are sorted and checkpointed."""
    return assign_place_ids(survivor_keys(listings)).select("row_no", "place_id", "copies")


def places_of(listings: DataFrame, numbered: DataFrame) -> DataFrame:
    """The ``numbered`` rows of ``listings`` cleaned and enriched; a caller reads only the columns that it uses."""
    return enrich_places(normalize_listings(listings).join(numbered, "row_no"))


def clean_places(listings: DataFrame) -> DataFrame:
    """One cleaned, enriched, uniquely numbered row per place; ``row_no`` must be unique."""
    return places_of(listings, numbered_survivors(listings)).select(*PLACE_COLUMNS)


def clean_places_unnumbered(listings: DataFrame) -> DataFrame:
    """Cleaned and enriched places without ids (the input to change merges)."""
    return enrich_places(survivors(listings)).drop("copies")


def listing_counts(listings: DataFrame) -> DataFrame:
    """One row: raw rows (copies included) and cleaned places, from one pass over the survivors."""
    return survivor_keys(listings).agg(
        F.sum("copies").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("clean_rows")
    ).select(F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), "clean_rows")


def distinct_domains(places: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL districts and types, numbered per domain."""
    values = (
        places.select(F.lit("district").alias("domain"), F.col("district").alias("value"))
        .unionByName(places.select(F.lit("type").alias("domain"), F.col("type").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return rank_within(values, "domain", [F.col("value").asc()], "position").select("domain", "position", "value")


def place_tag_rows(places: DataFrame) -> DataFrame:
    """One row per place and non-empty tag."""
    return places.select("place_id", F.explode("tags").alias("tag")).where(F.length("tag") > 0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.
# It states the same results in plain SQL and serves as an independent check.

# Unicode whitespace as an RE2 character class (RE2's \s is ASCII-only).
_SQL_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def city_sql(address: str) -> str:
    """SQL expression for the city of an (already space-trimmed) address."""
    parts = f"list_filter(list_transform(string_split({address}, ','), lambda p: {strip_sql('p')}), lambda p: p <> '')"
    bare = strip_sql(f"regexp_replace(({parts})[-1], '{_SQL_WS}*\\p{{Nd}}+{_SQL_WS}*$', '')")
    title = (
        f"array_to_string(list_transform(regexp_extract_all({bare}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda t: CASE WHEN regexp_matches(t, '^\\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '')"
    )
    return f"(CASE WHEN coalesce({bare}, '') = '' THEN 'Unknown' ELSE {title} END)"


def tags_sql(name: str, place_type: str) -> str:
    """SQL expression for the sorted distinct tags of a (name, type) pair."""
    from placecraft.functions.text import TAG_RULES

    text = f"(lower(coalesce({name}, '')) || ' ' || lower(coalesce({place_type}, '')))"
    rules = [
        f"CASE WHEN regexp_matches({text}, '(^|[^\\p{{L}}\\p{{N}}_])({'|'.join(words)})($|[^\\p{{L}}\\p{{N}}_])') THEN '{tag}' END"
        for tag, words in TAG_RULES
    ]
    slug = (
        f"CASE WHEN {place_type} IS NULL OR {place_type} = '' THEN 'unknown' "
        f"ELSE replace(replace({strip_sql(f'lower({place_type})')}, ' ', '-'), '&', 'and') END"
    )
    return f"list_sort(list_distinct(list_filter([{', '.join(rules)}, {slug}], lambda x: x IS NOT NULL)))"


NORMALIZED_LISTINGS_SQL = """
SELECT row_no, trim(type, ' ') AS type, trim(name, ' ') AS name, trim(address, ' ') AS address,
       coalesce(grade, 'Unrated') AS grade, coalesce(trim(district, ' '), 'Unknown') AS district,
       aga_division, ps_mc_uc
FROM listings
"""

# Common table expressions ending in `places`, the cleaned catalogue.
CLEAN_PLACES_CTES = f"""
norm AS ({NORMALIZED_LISTINGS_SQL}),
keys AS (SELECT min(row_no) AS row_no, count(*) AS copies FROM norm GROUP BY name, address),
survivors AS (SELECT n.*, k.copies FROM norm n JOIN keys k ON n.row_no = k.row_no),
enriched AS (SELECT *, {city_sql('address')} AS city, {tags_sql('name', 'type')} AS tags FROM survivors),
places AS (
  SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, address ASC NULLS FIRST) AS INTEGER) AS place_id,
         type, name, address, grade, district, aga_division, ps_mc_uc, city, tags
  FROM enriched)
"""

CLEAN_PLACES_SQL = "WITH " + CLEAN_PLACES_CTES + " SELECT * FROM places"

DERIVED_CITIES_SQL = "SELECT row_no, " + city_sql("trim(address, ' ')") + " AS city FROM listings"

DERIVED_TAGS_SQL = "SELECT row_no, " + tags_sql("trim(name, ' ')", "trim(type, ' ')") + " AS tags FROM listings"

LISTING_SURVIVORS_SQL = f"WITH norm AS ({NORMALIZED_LISTINGS_SQL}) SELECT min(row_no) AS row_no, count(*) AS copies FROM norm GROUP BY name, address"

PLACE_ID_BY_ROW_SQL = f"""
WITH norm AS ({NORMALIZED_LISTINGS_SQL}),
k AS (SELECT name, address, min(row_no) AS row_no FROM norm GROUP BY name, address)
SELECT row_no, CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, address ASC NULLS FIRST) AS INTEGER) AS place_id FROM k
"""

LISTING_COUNTS_SQL = f"""
WITH norm AS ({NORMALIZED_LISTINGS_SQL})
SELECT (SELECT count(*) FROM listings) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT name, address FROM norm)) AS clean_rows
"""

DISTINCT_DOMAINS_SQL = "WITH " + CLEAN_PLACES_CTES + """
SELECT 'district' AS domain, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT district AS value FROM places WHERE district IS NOT NULL)
UNION ALL
SELECT 'type', CAST(row_number() OVER (ORDER BY value) AS INTEGER), value
FROM (SELECT DISTINCT type AS value FROM places WHERE type IS NOT NULL)
"""

PLACE_TAG_ROWS_SQL = "WITH " + CLEAN_PLACES_CTES + """
SELECT place_id, tag FROM (SELECT place_id, unnest(tags) AS tag FROM places) WHERE length(tag) > 0
"""
