"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what the next one reads;
``run`` writes every stage's result as Parquet, so a lost executor never
repeats an earlier stage.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placecraft.llm import mixing, packing, queries, quality, simhash
from placecraft.llm.buffers import free_name
from placecraft.llm.tokens import rank_file, token_count
from placecraft.session import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = free_name(docs, "score")
    scored = quality.score_quality(docs, queries.fit_quality(spark, docs, sf_dir), score_col=score)
    return scored.where(F.col(score) >= queries.KEEP_SCORE).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text, so rows that share an id or lack one
    are judged by their own text; repeated rows leave one.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicate_groups(rows, words=4, distance=4, id_col=row)
    first = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return rows.join(first, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    hidden = queries.hide_personal_data(spark, docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources: every document stays, and small sources repeat up to twice."""
    return mixing.mix_sources(docs, token_count(rank_file()), max_repeats=2.0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the encoded documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, rank_file(), capacity=1024)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("PII", hide_personal_data),
    ("mixing sources to target weights", mix_by_source),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
