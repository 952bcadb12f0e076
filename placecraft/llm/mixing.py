"""Mix sources to temperature weights and realise the mix as permuted blocks.

A source with share p of all tokens gets a weight in proportion to p**a.  The
exponent a is searched between 0 (all sources alike) and 1 (as they are) for
a target: an entropy of the weights, or the most often that any source may
repeat.  Only the sources' totals are needed, and each step of the search is
one aggregate that narrows the interval by a constant factor.

Every source is then drawn in epochs.  Whole epochs take every document once;
the last one takes blocks of documents in a random order until the source's
token budget is spent.  The cut is one position per source, so documents are
chosen where they lie and texts are never shuffled.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.session import ensure_checkpoint_dir

_STEPS = 32
_BLOCK_DOCUMENTS = 1_000
#: So many sources are sent to every task; more are joined by a shuffle.
_BROADCAST_SOURCES = 50_000


def temperature(
    totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None, tolerance: float = 1e-6
) -> float:
    """The exponent that meets the target for ``totals`` (one ``tokens`` value per source).

    With ``max_repeats``, the smallest exponent at which no source repeats
    more than that when every document is used at least once.  With
    ``entropy`` (in nats), the exponent whose weights have that entropy, or
    the nearest in reach.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    sizes = totals.where("tokens > 0")
    whole, least, most = sizes.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if whole is None:
        return 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(whole))
    while high - low > tolerance:
        tries = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        if max_repeats is not None:
            flat_enough = [(most / least) ** (1 - a) > max_repeats for a in tries]
        else:
            sums = sizes.agg(
                *[F.sum(F.pow(share, F.lit(a))).alias(f"z{i}") for i, a in enumerate(tries)],
                *[F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"s{i}") for i, a in enumerate(tries)],
            ).first()
            z, s = sums[: _STEPS + 1], sums[_STEPS + 1 :]
            flat_enough = [
                log(zi) - a * si / zi > entropy for a, zi, si in zip(tries, z, s, strict=True)
            ]
        above = sum(flat_enough)  # the criterion falls with the exponent
        if above == 0:
            return low
        if above > _STEPS:
            return high
        low, high = tries[above - 1], tries[above]
    return high


def mix_sources(
    documents: DataFrame,
    tokens: Column,
    max_repeats: float | None = None,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 11,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``documents``, each row as often as the mix draws it.

    Adds ``mix_tokens`` (the row's ``tokens``), ``mix_weight`` (its source's
    weight), ``mix_epoch`` (0, 1, ...), and ``mix_block`` and ``mix_order``,
    by which a reader sorts an epoch to see its permutation.  ``budget`` is
    the number of tokens to draw; by default it is the least that uses every
    document.  A null source is a source.  Rows without tokens are drawn in
    whole epochs with their source, and once if their source has no tokens.
    Rows of one source that share an id are drawn together.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    thin = documents.select(
        F.struct(F.col(source_col).alias("name")).alias("src"), F.col(id_col).alias("id"), tokens.alias("tokens")
    ).checkpoint()
    totals = thin.groupBy("src").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).checkpoint()
    exponent = temperature(totals, max_repeats, entropy)
    raised = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    found = totals.where("tokens > 0").agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    norm, need = (found[0] or 1.0), (found[1] or 0.0)
    spend = float(budget) if budget is not None else norm * need
    sources, rows = totals.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = max(1, rows // _BLOCK_DOCUMENTS)

    def by_source(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if sources <= _BROADCAST_SOURCES else table

    repeats = F.when(F.col("tokens") > 0, F.round(raised / norm * spend / F.col("tokens"), 9)).otherwise(F.lit(1.0))
    quotas = totals.select(
        "src",
        F.when(F.col("tokens") > 0, raised / norm).otherwise(F.lit(0.0)).alias("weight"),
        F.floor(repeats).cast("int").alias("whole"),
        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"),
    )
    block = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(blocks)).cast("int")

    def order(epoch: Column, block: Column) -> tuple[Column, Column]:
        return F.xxhash64(F.lit(seed), epoch, block), F.xxhash64(F.lit(seed), epoch, F.col("id"), F.lit(1))

    # The last epoch of each source: the block where its budget ends, and the last document taken there.
    last = thin.join(by_source(quotas), "src").withColumn("block", block)
    block_order, row_order = order(F.col("whole"), F.col("block"))
    last = last.select("src", "tokens", "rest", block_order.alias("block_order"), row_order.alias("row_order"))
    so_far = Window.partitionBy("src").orderBy("block_order")
    ends = (
        last.groupBy("src", "rest", "block_order")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.sum("tokens").over(so_far))
        .where("upto > rest and upto - tokens <= rest")
        .groupBy("src")
        .agg(F.min(F.struct("block_order", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("end"))
        .select("src", F.col("end.block_order").alias("end_block"), F.col("end.left").alias("left"))
    )
    in_block = Window.partitionBy("src").orderBy("row_order")
    cuts = (
        last.join(ends.withColumnRenamed("end_block", "block_order"), ["src", "block_order"])
        .withColumn("upto", F.sum("tokens").over(in_block))
        .where("upto <= left")
        .groupBy("src")
        .agg(F.max("row_order").alias("end_row"))
    )
    plan = quotas.join(ends.drop("left"), "src", "left").join(cuts, "src", "left")

    full = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.struct(F.col(source_col).alias("name")).alias("src"),
        tokens.alias("mix_tokens"),
    )
    drawn = full.join(by_source(plan), "src").withColumn("block", block)
    drawn = drawn.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
    block_order, row_order = order(F.col("mix_epoch"), F.col("block"))
    drawn = drawn.withColumn("mix_block", block_order).withColumn("mix_order", row_order)
    in_budget = (F.col("mix_block") < F.col("end_block")) | (
        (F.col("mix_block") == F.col("end_block")) & (F.col("mix_order") <= F.col("end_row"))
    )
    own = [c for c in documents.columns if c not in ("mix_tokens", "mix_weight", "mix_epoch", "mix_block", "mix_order")]
    return drawn.where((F.col("mix_epoch") < F.col("whole")) | in_budget).select(
        *[F.col(f"row.`{c}`") for c in own],
        "mix_tokens",
        F.col("weight").alias("mix_weight"),
        "mix_epoch",
        "mix_block",
        "mix_order",
    )
