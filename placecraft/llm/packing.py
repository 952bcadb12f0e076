"""Pack documents into as few training sequences as best fit finds.

Only lengths matter to a packing, so the plan is made on the histogram of
piece lengths, which has at most ``capacity`` rows however many documents
there are.  Pieces above a third of the capacity come at most two to a
sequence: each, from the longest down, is matched with the longest that still
fits beside it.  Shorter pieces, from the longest down, each go where the
smallest gap still holds them.  Equal lengths are placed in bulk, so the plan is
a short list of runs: piece number r of a length takes its place by arithmetic.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placecraft.llm.buffers import slices
from placecraft.llm.tokens import encoding
from placecraft.session import ensure_checkpoint_dir

END_OF_DOCUMENT = 2
#: Pieces numbered by one window partition, about.
_SHARD_PIECES = 20_000
_PIECES = ["id", "piece", "start", "length", "ids_crc32"]


def cut_pieces(
    documents: DataFrame, ranks: str, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32): the encoded documents, each closed by the id 2.

    Only documents over ``capacity`` are cut, into pieces of exactly
    ``capacity``; the first one takes the remainder.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            for part in slices(batch, "text"):
                row, piece, start, length, crc = [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text or "")
                    ids.append(END_OF_DOCUMENT)
                    raw = memoryview(np.array(ids, "<u4")).cast("B")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        edges = [0, len(ids)]
                    for k in range(len(edges) - 1):
                        row.append(i)
                        piece.append(k)
                        start.append(edges[k])
                        length.append(edges[k + 1] - edges[k])
                        crc.append(zlib.crc32(raw[4 * edges[k] : 4 * edges[k + 1]]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    _PIECES,
                )

    picked = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first_rank, n, per_sequence, first_sequence, offset) that place every piece.

    Of a length's pieces, the ``n`` from ``first_rank`` on fill consecutive
    sequences from ``first_sequence``, ``per_sequence`` side by side from
    ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> runs (first sequence, how many)
    order: list[int] = []  # the free rooms, ascending
    opened = 0

    def free(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                insort(order, room)
            gaps[room].append((first, n))

    def place(length: int, n: int, each: int, first: int, offset: int) -> None:
        runs.append((length, ranks[length], n, each, first, offset))
        ranks[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while n := left[length]:
            fits = [x for x in large[: bisect_left(large, capacity - length + 1)] if left[x] and x <= length]
            partner = fits[-1] if fits else 0
            if partner == length and n > 1:
                place(length, n // 2 * 2, 2, opened, 0)
                free(capacity - 2 * length, opened, n // 2)
                opened += n // 2
                continue
            if partner == length:
                partner = fits[-2] if len(fits) > 1 else 0
            n = min(n, left[partner]) if partner else n
            place(length, n, 1, opened, 0)
            if partner:
                place(partner, n, 1, opened, length)
            free(capacity - length - partner, opened, n)
            opened += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                each = capacity // length
                free(capacity, opened, max(1, n // each))
                opened += max(1, n // each)
                continue
            room = order[at]
            first, sequences = gaps[room].pop()
            if not gaps[room]:
                del gaps[room]
                order.pop(at)
            each = min(room // length, n)
            used = min(sequences, n // each)
            place(length, used * each, each, first, capacity - room)
            free(room - each * length, first, used)
            free(room, first + used, sequences - used)
    return runs


def _ranked(pieces: DataFrame) -> DataFrame:
    """``rank``: numbers 0, 1, ... within each length, without gathering a length in one task."""
    shards = max(1, pieces.count() // _SHARD_PIECES)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shards)))
    sizes = dealt.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "shard").orderBy("id", "piece", "start", "ids_crc32")
    numbered = dealt.withColumn("row", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["length", "shard"]).withColumn("rank", F.col("before") + F.col("row"))


def pack_documents(
    documents: DataFrame, ranks: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: its document, its place there, and its place in a sequence.

    Columns: id_col, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset.  Every sequence is
    filled from 0 without gaps and holds at most ``capacity`` tokens.  Null and
    empty texts are one token, the closing id; repeated rows are packed each.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = cut_pieces(documents, ranks, capacity, id_col, text_col).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    runs = plan_packing(counts, capacity)
    plan = spark.createDataFrame(
        runs or [(0, 0, 0, 1, 0, 0)],
        "length long, first_rank long, n long, per_sequence long, first_sequence long, place long",
    )
    # One row for each length, its runs in order of rank; the plan's size depends on the capacity alone.
    plan = plan.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first_rank", "n", "per_sequence", "first_sequence", "place"))).alias("runs")
    )
    run = F.element_at(F.filter("runs", lambda r: r["first_rank"] <= F.col("rank")), -1)
    placed = _ranked(pieces).join(F.broadcast(plan), "length").withColumn("run", run)
    nth = F.col("rank") - F.col("run.first_rank")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("run.first_sequence") + F.floor(nth / F.col("run.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("run.place") + nth % F.col("run.per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
