"""Near-duplicate embeddings by sign hashing in several tables, with exact cosines.

The signs of a vector against random hyperplanes form one code per table, and
vectors meet where a code is equal.  Every pair that meets is checked by its
cosine in double precision.  The number of tables follows from the code length
and the similarity, so that a pair just at the limit is missed with a
probability of at most ``miss``; closer pairs are missed far less often.

Equal vectors are one class.  A bucket that outgrows one task is cut into
pieces, and each pair of pieces is a task of its own, so no pair is lost and
no task holds an unbounded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.llm.components import connected_components
from placecraft.session import ensure_checkpoint_dir

BUCKET_VECTORS = 256
#: Classes of one bucket that a task compares with one another.
PIECE_VECTORS = 2_000


def table_shape(classes: int, similarity: float, miss: float) -> tuple[int, int]:
    """(bits a code, tables) for so many vectors and a chance ``miss`` of losing a pair at the limit."""
    bits = min(30, max(4, round(log2(max(classes, 1) / BUCKET_VECTORS + 1))))
    together = (1 - acos(min(similarity, 1.0)) / pi) ** bits
    return bits, 1 if together >= 1 else max(1, ceil(log(miss) / log(1 - together)))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One 32-bit code for each vector and table."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)


def _usable(vector: str) -> F.Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _compare(similarity: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one bucket, or of two pieces of it: what each class gains, and a star for each group."""
        ids, copies, table = rows["id"].to_numpy(), rows["copies"].to_numpy(), int(rows["table"].iloc[0])
        units = np.stack([np.frombuffer(v, np.float64) for v in rows["vector"]])
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        codes = np.stack([np.frombuffer(c, np.int32) for c in rows["codes"]])[:, :table]
        piece, (first, second) = rows["piece"].to_numpy(), (rows["low"].iloc[0], rows["high"].iloc[0])
        gained, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        near = units @ units.T >= similarity
        np.fill_diagonal(near, False)
        if first != second:
            near &= piece[:, None] != piece[None, :]
        i, j = np.nonzero(near)
        for k in range(0, len(i), 1 << 20):
            a, b = i[k : k + (1 << 20)], j[k : k + (1 << 20)]
            new = ~(codes[a] == codes[b]).any(axis=1)  # else an earlier table has counted the pair
            np.add.at(gained, a[new], copies[b[new]])
        while len(i):
            lower = label.copy()
            np.minimum.at(lower, i, label[j])
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        linked = near.any(axis=1)
        return pd.DataFrame({"id": ids[linked], "gained": gained[linked], "root": ids[label[linked]]})

    return links


def linked_embeddings(
    embeddings: DataFrame,
    similarity: float = 0.95,
    miss: float = 1e-4,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id_col, n_links, component_id, kept) of every row.

    Rows link when their cosine is at least ``similarity``; equal vectors
    always do.  ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the rows that bear it.  Vectors that are null, zero or hold
    a null, NaN or infinite component link with nothing, nor do vectors of
    different lengths.  A null id is returned with ``kept`` false.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = embeddings.select(F.col(id_col).alias("own_id"), vector.alias("vector"))
    usable = rows.where(_usable("vector")).withColumn("id", F.xxhash64("vector"))
    classes = (
        usable.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("own_id").alias("first_id"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    bits, tables = table_shape(classes.count(), similarity, miss)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                codes = sign_codes(values, bits, tables, seed)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("copies"),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(codes.tolist(), pa.list_(pa.int32())),
                        pa.array(np.full(len(values), length, np.int32)),
                    ],
                    ["id", "copies", "vector", "codes", "code", "length"],
                )

    codes = (
        classes.select("id", "copies", "vector")
        .mapInArrow(coded, "id long, copies long, vector binary, codes binary, code array<int>, length int")
        .checkpoint()
    )
    bucket = ["length", "table", "key"]
    entries = codes.select("id", "length", F.posexplode("code").alias("table", "key"))
    sizes = (
        entries.groupBy(*bucket)
        .agg(F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .withColumn("pieces", F.ceil(F.col("size") / PIECE_VECTORS).cast("int"))
    )
    dealt = (
        codes.select("id", "copies", "vector", "codes", "length", F.posexplode("code").alias("table", "key"))
        .join(sizes, bucket)
        .withColumn("piece", F.pmod(F.hash("id"), F.col("pieces")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("low", F.least("piece", "other"))
        .withColumn("high", F.greatest("piece", "other"))
    )
    found = (
        dealt.groupBy(*bucket, "low", "high")
        .applyInPandas(_compare(similarity), "id long, gained long, root long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("gained").alias("gained"))
    groups = connected_components(found, "id", "root")
    rooted = (
        classes.select("id", "copies", "first_id")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            "first_id",
            (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("root"),
        )
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_class = rooted.join(named, "root").select("id", "n_links", "component_id")
    keys = rows.select("own_id", F.when(_usable("vector"), F.xxhash64("vector")).alias("id"))
    component = F.when(F.col("id").isNull(), F.col("own_id")).otherwise(F.col("component_id"))
    return keys.join(by_class, "id", "left").select(
        F.col("own_id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("own_id") == component, F.lit(False)).alias("kept"),
    )
