"""Bottom-k fingerprints of texts: the k smallest hashes of their word shingles.

Fingerprints are plain sorted arrays of 64-bit hashes, made, merged and
compared by SQL functions.  The fingerprint of a union of texts follows from
those of its parts.  Two fingerprints estimate the resemblance and containment
of the shingle sets, and one estimates how many distinct shingles there are;
while a text has fewer than k shingles, all of these are exact.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5
#: Rows that one window partition orders, about, and the most partitions that the bounds are kept for.
_BUCKET_ROWS = 1_000
_MAX_BUCKETS = 10_000


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one run, a text without words has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S++"), F.lit(0))

    def hashed(tokens: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(tokens) - words), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(words)])
        )
        short = F.when(F.size(tokens) > 0, F.array(F.xxhash64(F.concat_ws(" ", tokens)))).otherwise(
            F.array().cast("array<bigint>")
        )
        return F.when(F.size(tokens) >= words, runs).otherwise(short)

    return F.get(F.transform(F.array(found), hashed), F.lit(0))


def bottom(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    return bottom(shingle_hashes(text, words), size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of both texts' shingles together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all, 0 to 1; two texts without words are alike."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(print_: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    share = (F.element_at(print_, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(print_) < size, F.size(print_).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; a text without words is contained."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merge_groups(prints: DataFrame, groups: list[str], print_col: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, in ``print_col``.

    Each task passes on at most ``size`` hashes of a group, so a group may
    hold any share of the rows.  Groups without any hash are left out.
    """
    hashes = prints.select(*groups, F.explode(print_col).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("_hash"))
    least = hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
    return least.groupBy(*groups).agg(F.sort_array(F.collect_list("_hash")).alias(print_col))


def with_next(rows: DataFrame, id_col: str, text_col: str, derived: dict[str, Column]) -> DataFrame:
    """``rows``, their ``derived`` columns, and a struct ``next`` of text and derived columns of the next row.

    The next row is the one that follows by descending id; the last row is
    followed by the first.  Rows are dealt into ranges of ids, and the first
    row of each range is also sent to the range before it, so every row meets
    its successor after one shuffle.  Null ids come last; rows that share an
    id follow by a hash of their text.
    """
    count = rows.count()
    buckets = min(_MAX_BUCKETS, count // _BUCKET_ROWS + 1)
    as_double = rows.withColumn("_at", F.col(id_col).cast("double"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(as_double.approxQuantile("_at", shares, 0.2 / buckets))) if shares else []
    dealt = Bucketizer(
        splits=[-float("inf"), *(bounds or [0.0]), float("inf")],
        inputCol="_at",
        outputCol="_bucket",
        handleInvalid="keep",
    ).transform(as_double)
    own = dealt.select(
        *rows.columns,
        F.when(F.col(id_col).isNull(), F.lit(-1.0)).otherwise(F.col("_bucket")).alias("_bucket"),
        F.xxhash64(text_col).alias("_tie"),
        F.lit(0).alias("_guest"),
    )
    heads = own.groupBy("_bucket").agg(F.max(F.struct(F.col(id_col).alias("id"), "_tie")).alias("_head"))
    # One row a range: it is sent to the range before, the very first one to the last range.
    down = Window.orderBy(F.desc("_bucket"))
    before = F.coalesce(F.lag("_bucket").over(down), F.min("_bucket").over(Window.partitionBy()))
    heads = heads.withColumn("_before", before)
    guests = (
        own.join(F.broadcast(heads), "_bucket")
        .where(F.col(id_col).eqNullSafe(F.col("_head.id")) & (F.col("_tie") == F.col("_head._tie")))
        .dropDuplicates(["_bucket"])
        .select(*rows.columns, F.col("_before").alias("_bucket"), "_tie", F.lit(1).alias("_guest"))
    )
    order = Window.partitionBy("_bucket").orderBy("_guest", F.desc_nulls_last(id_col), F.desc("_tie"))
    return (
        own.unionByName(guests)
        .withColumns(derived)
        .withColumn("next", F.lead(F.struct(text_col, *derived)).over(order))
        .where("_guest = 0")
        .drop("_bucket", "_tie", "_guest")
    )


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits a hash."""
    return F.lower(F.array_join(F.transform(print_, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
