"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placecraft.llm import (
    collocations,
    lengths,
    mixing,
    packing,
    pages,
    pii,
    quality,
    repeats,
    simhash,
    sketches,
    vector_codes,
    vectors,
    word_tokens,
)
from placecraft.llm.tokens import rank_file, token_count
from placecraft.session import ensure_checkpoint_dir

#: Names the setting that holds the secret key of pseudonyms; without it every run draws its own.
PII_KEY_CONF = "placecraft.pii.key"
KEEP_SCORE = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def hide_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return pii.pseudonymize(docs, spark.conf.get(PII_KEY_CONF, None) or secrets.token_hex(32))


def in_held_out_fold(doc_id: str = "doc_id"):
    """The quarter of documents, by CRC-32 of the id as text, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality.Model:
    return quality.train_quality(docs, read(spark, sf_dir, "labels").where(~in_held_out_fold()))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced: doc_id, text, n_values."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return hide_personal_data(spark, docs)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that stand anywhere else too."""
    return repeats.remove_repeats(read(spark, sf_dir, "documents"), length=400).drop("kept")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash.near_duplicate_groups(read(spark, sf_dir, "documents"), words=4, distance=4)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far fingerprints follow an edit: each document's latter half gives way to the next document's start."""
    docs = read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = sketches.with_next(docs, "doc_id", "text", {"own": sketches.fingerprint(F.col("text"))})
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        "own",
        F.col("next.own").alias("next_own"),
        F.concat(F.substr("text", F.lit(1), n_chars - half), F.substr("next.text", F.lit(1), half)).alias("edited"),
    )
    sketched = edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "own",
        "next_own",
        sketches.fingerprint(F.col("edited")).alias("edited_own"),
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sketches.as_text(F.col("own")).alias("fingerprint"),
        sketches.as_text(F.col("edited_own")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("edited_own")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every context limit would keep and lose of the corpus."""
    return lengths.length_profile(read(spark, sf_dir, "documents"), rank_file())


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, sf_dir, "documents"), rank_file(), capacity=1024)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, fit_quality(spark, docs, sf_dir)).select(
        "doc_id",
        in_held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return vectors.linked_embeddings(read(spark, sf_dir, "embeddings"), similarity=0.95)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn for a mix in which no source repeats more than twice."""
    ensure_checkpoint_dir(spark)
    docs = read(spark, sf_dir, "documents")
    # Kept, so that no text is encoded twice.
    sizes = docs.select("doc_id", "source", token_count(rank_file()).alias("n_tokens")).checkpoint()
    mixed = mixing.mix_sources(sizes, F.col("n_tokens"), max_repeats=2.0)
    return mixed.select(
        "doc_id", "source", "mix_tokens", "mix_weight", "mix_epoch", "mix_block", "mix_order"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    labeller = pages.train_labeller(pages.example_pages())
    return pages.extract_main_text(read(spark, sf_dir, "pages").select("page_id", "url", "html"), labeller)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as a code of 16 entries, with its error and that of all embeddings of its label."""
    ensure_checkpoint_dir(spark)
    vectors = read(spark, sf_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors, parts=16, size=64, rounds=2)
    # Kept, so that the errors of a label and of its vectors come from one pass.
    coded = vector_codes.encode_vectors(vectors, books).select("vec_id", "label", "code", "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return collocations.collocations(read(spark, sf_dir, "documents"), max_words=3, min_count=10, top=2000)


def encoded_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = rank_file()
    encoded = read(spark, sf_dir, "documents").select("doc_id", word_tokens.encode("text", ranks).alias("tokens"))
    numbers = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(word_tokens.decode("tokens", ranks).cast("binary"), 256).alias("decoded_sha256"),
    )
