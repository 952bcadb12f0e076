"""Vectors as short codes: product quantisation in integers.

Components become whole numbers and every vector is cut into equal parts, each
coded by its nearest entry of a small codebook.  Parts and entries go through
an integer Walsh-Hadamard transform, which multiplies every squared distance
by the transformed length and gathers most of it in the first coefficients.
Summing squared differences in order of sequency (sign changes of the basis
row) therefore rules out most entries early, and no step rounds.

Codebooks are a few thousand numbers whatever the table's size: tasks return
sums for each entry, and only those reach the Spark driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]`` and the factor that turned components into integers."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Digest of all decimal components, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform of integer rows, padded with zeros to a power of two, in sequency order."""
    n, length = rows.shape
    size = 1 << max(length - 1, 0).bit_length()
    out = np.zeros((n, size), np.int64)
    out[:, :length] = rows
    half = 1
    while half < size:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    signs = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)])
    return out[:, np.argsort(np.count_nonzero(np.diff(signs, axis=1), axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; ties go to the lower index.

    An entry leaves as soon as its sum exceeds the whole distance of the
    entry that looked best after the first coefficient.
    """
    if len(parts) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x, c = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (x[:, :1] - c[None, :, 0]) ** 2
    limit = ((x - c[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for k in range(1, x.shape[1]):
        sums += (x[row, k] - c[entry, k]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, first)
    best = np.flatnonzero(sums == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // x.shape[1]


def _integers(vectors: pa.Array, shape: tuple[int, int], scale: int) -> np.ndarray:
    """Vectors as integers [row, part, position]; shorter ones end in zeros."""
    parts, width = shape
    flat = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    size = 1 << max(width - 1, 0).bit_length()
    # Transformed squared distances sum up to at most 4 * size**2 * width * largest**2.
    if len(flat) and np.abs(flat).max() >= (2**61 / (size * size * width)) ** 0.5:
        raise ValueError("a component is too large for exact 64-bit distances; scale the vectors down")
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), parts * width), np.int64)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lengths)), lengths), column] = flat
    return out.reshape(len(vectors), parts, width)


def _assigned(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances [row, part]."""
    found = [nearest_entries(vectors[:, k], entries[k]) for k in range(len(entries))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Codebooks:
    """Codebooks of all usable vectors after ``rounds`` of assigning and averaging.

    They start as the parts of the ``size`` vectors with the smallest ids
    (rows of equal id by their components, a null id last); averages round
    down, and entries without parts stay.  Vectors may differ in length:
    shorter ones count as filled up with zeros, and so does a length that
    ``parts`` doesn't divide.  Without usable vectors the codebooks have no entries.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    width = max(-(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // parts), 1)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).select("vector").collect()
    start = pa.array([r.vector for r in first], pa.list_(pa.float64()))
    entries = _integers(start, (parts, width), scale).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):

        def summed(batches: Iterator[pa.RecordBatch], entries: np.ndarray = entries) -> Iterator[pa.RecordBatch]:
            # The last position counts parts.
            sums = np.zeros((*entries.shape[:2], width + 1), np.int64)
            for batch in batches:
                found = _integers(batch.column("vector"), (parts, width), scale)
                codes, _ = _assigned(found, entries)
                for k in range(parts):
                    np.add.at(sums[k, :, :width], codes[:, k], found[:, k])
                    sums[k, :, width] += np.bincount(codes[:, k], minlength=entries.shape[1])
            cell = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

        totals = rows.select("vector").mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        sums = np.zeros((*entries.shape[:2], width + 1), np.int64)
        for cell, total in totals.collect():
            sums.flat[cell] = total
        count = sums[:, :, width:]
        entries = np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), entries)
    return Codebooks(np.ascontiguousarray(entries), scale)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """The rows with usable vectors, with ``code`` (an entry's index for each part) and ``error``.

    ``error`` is the squared distance between the scaled vector and its
    entries.  Columns of these names are replaced; all others stay.
    """
    parts, _, width = books.entries.shape

    def coded(batch: pa.Array) -> pa.Array:
        codes, errors = _assigned(_integers(batch, (parts, width), books.scale), books.entries)
        bounds = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts)
        lists = pa.ListArray.from_arrays(bounds, pa.array(codes.ravel().astype(np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(errors.sum(axis=1))], ["code", "error"])

    found = F.arrow_udf(coded, "code array<int>, error long")(F.col(vector_col))
    kept = [F.col(c) for c in vectors.columns if c not in ("code", "error")]
    whole = F.struct(*kept).alias("row")
    return (
        vectors.where(usable(F.col(vector_col)))
        .select(whole, found.alias("found"))
        .select("row.*", "found.code", "found.error")
    )
