"""Exact histogram of encoded document lengths, and what every context limit would keep.

Documents are encoded whole and only their lengths are counted, combined
before the shuffle.  One row per distinct length remains, and suffix sums over
those rows answer every question about a limit exactly: how many documents
are longer, and how many tokens truncating or dropping them would lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placecraft.llm.buffers import slices
from placecraft.llm.tokens import encoding
from placecraft.session import ensure_checkpoint_dir

#: Lengths summed by one window partition.
_BLOCK = 1024


def encoded_lengths(documents: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, documents): counts of encoded lengths by batch of rows; a null text has no tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = [len(encode(text or "")) for text in part.column("text").to_pylist()]
                length, count = np.unique(np.array(sizes, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(count)], ["n_tokens", "documents"])

    return documents.select(F.col(text_col).alias("text")).mapInArrow(counted, "n_tokens long, documents long")


def length_profile(documents: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """One row per distinct encoded length, read as a context limit.

    n_tokens, documents (of exactly this length), documents_longer,
    tokens_longer (all tokens of longer documents), truncated_tokens (what
    cutting them at n_tokens loses), tokens_within (total after cutting) and
    quantile (share of documents at most this long).  Null and empty texts
    have length 0; an empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counts = (
        encoded_lengths(documents, ranks, text_col)
        .groupBy("n_tokens")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
        .checkpoint()
    )
    tokens = F.col("n_tokens") * F.col("documents")
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_documents",
        "all_tokens",
    )
    truncated = F.col("tokens_longer") - F.col("documents_longer") * F.col("n_tokens")
    return summed.select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        truncated.alias("truncated_tokens"),
        (F.col("all_tokens") - truncated).alias("tokens_within"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"),
    )
