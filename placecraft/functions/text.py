"""Column expressions for the catalogue's text fields.

All of them run inside the JVM (regular expressions and higher-order array
functions), so cleaning stays in whole-stage code generation and never ships
rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules for place tags: tag name, then the words that fire it.
# A word fires its tag only when it appears as a whole word.
TAG_RULES: list[tuple[str, list[str]]] = [
    ("beach", ["bay", "beach", "bentota", "coast", "coral", "hikkaduwa", "negombo", "sea"]),
    ("asian-cuisine", ["asian", "chinese", "french", "indian", "italian", "japanese", "korean", "thai"]),
    ("grill", ["barbecue", "bbq", "grill", "steak"]),
    ("cafe", ["bake", "bakery", "cafe", "coffee", "tea"]),
    ("wellness", ["ayurveda", "herbal", "massage", "spa", "wellness"]),
    ("garden", ["garden", "herb", "spice"]),
    ("watersport", ["boat", "dive", "diving", "jet", "raft", "ski", "surf", "water"]),
    ("tour-operator", ["expedition", "holiday", "tour", "tours", "travel", "trip", "vacation"]),
    ("stay", ["hostel", "hotel", "inn", "lodge", "resort", "villa"]),
    ("shopping", ["art", "batik", "craft", "gem", "gift", "handicraft", "shop", "silver", "store"]),
    ("restaurant", ["bistro", "dine", "dining", "eatery", "food", "kitchen", "restaurant"]),
    ("nightlife", ["bar", "cocktail", "pub", "whiskey", "wine"]),
]

# A "word character" in the sense of Unicode-aware regular expressions:
# letters, numbers and the underscore.  Combining marks are not word
# characters, so a Latin keyword followed by a mark still ends a word.
_WORD = r"[\p{L}\p{N}_]"

# Unicode whitespace at either end of a string (spaces, tabs, line breaks,
# no-break and other Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (not only U+0020)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(c)


def title_words(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap`` this treats any non-letter (a hyphen, a digit, a
    combining mark) as a break, so ``JA-ELA`` becomes ``Ja-Ela``.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2)))),
        ).otherwise(t),
    )
    return F.array_join(fixed, "")


def city_from_address(address: Column) -> Column:
    """City of a free-text address: the last non-empty comma-separated part.

    One trailing run of digits (with the whitespace around it) is removed and
    the rest title-cased; ``Unknown`` when nothing is left.  There is no
    fallback to an earlier part.
    """
    parts = F.filter(
        F.transform(F.split(trim_spaces(address), ","), strip_space),
        lambda p: p != F.lit(""),
    )
    last = F.try_element_at(parts, F.lit(-1))
    bare = strip_space(F.regexp_replace(last, r"(?U)\s*\d+\s*\z", ""))
    return F.when(bare.isNull() | (bare == F.lit("")), F.lit("Unknown")).otherwise(
        title_words(bare)
    )


def type_slug(place_type: Column) -> Column:
    """Tag form of a place type: lower-case, stripped, spaces to ``-``, ``&`` to ``and``."""
    slug = F.replace(
        F.replace(strip_space(F.lower(place_type)), F.lit(" "), F.lit("-")),
        F.lit("&"),
        F.lit("and"),
    )
    return F.when(place_type.isNull() | (place_type == F.lit("")), F.lit("unknown")).otherwise(slug)


def keyword_tags(name: Column, place_type: Column, rules=TAG_RULES) -> Column:
    """Tags whose keywords occur as whole words in ``lower(name) || ' ' || lower(type)``.

    All keywords are matched in one regular-expression scan; each matched
    word is then mapped to its tag through a literal map.
    """
    text = F.concat(
        F.lower(F.coalesce(name, F.lit(""))), F.lit(" "), F.lower(F.coalesce(place_type, F.lit("")))
    )
    words = sorted({w for _, ws in rules for w in ws}, key=lambda w: (-len(w), w))
    pattern = "(?<!" + _WORD + ")(" + "|".join(words) + ")(?!" + _WORD + ")"
    lookup = F.create_map(*[F.lit(x) for tag, ws in rules for w in ws for x in (w, tag)])
    found = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.array_distinct(F.transform(found, lambda w: F.element_at(lookup, w)))


def place_tags(name: Column, place_type: Column, rules=TAG_RULES) -> Column:
    """Distinct, ascending union of the keyword tags and the type slug."""
    return F.array_sort(
        F.array_distinct(F.array_union(keyword_tags(name, place_type, rules), F.array(type_slug(place_type))))
    )
