"""Gap-free, ordered numbering of a DataFrame without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the key, materialised
(range bounds come from a sample and could differ between evaluations), and
each row's number is its position inside its partition plus the number of
rows in all earlier partitions.  The input is materialised once before the
range sampling, so an expensive input plan is never evaluated twice.  Only one row per partition ever travels to
a single place (the offsets table), which is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the record's position within its
# partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "id",
    start: int = 1,
    id_type: str = "int",
    materialize: bool = True,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (which must be a total order).

    Range bounds are found by sampling the input, which runs it; with
    ``materialize`` the input is checkpointed first so that an expensive
    plan runs once, not for the sample and again for the shuffle.  Callers
    numbering a small aggregate pass ``materialize=False``: running it twice
    is cheaper than writing it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    source = df.checkpoint(eager=True) if materialize else df
    ranged = source.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = located.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast(id_type)
    )
    return numbered.drop("_part", "_pos", "_offset")


def rank_within(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    rank_col: str = "position",
) -> DataFrame:
    """1-based position within each ``group_col`` value, without putting a group in one task.

    Rows are numbered globally by ``(group_col, *order)``; each group's first
    number is then subtracted.  The per-group minimum is a partial aggregate,
    so a very large group costs no more than a small one.
    """
    numbered = number_rows(
        df, [F.col(group_col).asc_nulls_first(), *order], id_col="_gid", id_type="long", materialize=False
    )
    firsts = numbered.groupBy(group_col).agg(F.min("_gid").alias("_first"))
    return (
        numbered.join(firsts, numbered[group_col].eqNullSafe(firsts[group_col]))
        .select(
            numbered["*"],
            (F.col("_gid") - F.col("_first") + F.lit(1)).cast("int").alias(rank_col),
        )
        .drop("_gid")
    )
