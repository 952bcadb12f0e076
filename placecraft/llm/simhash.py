"""Near-duplicate texts by SimHash fingerprints and vantage-point search.

A fingerprint has 64 bits, each the majority over the hashes of the text's
word shingles.  Texts whose fingerprints differ in few bits are linked, and
linked texts form groups.

Equal fingerprints are one point.  Points that differ in at most r bits agree
on m - r of m equal blocks of bits, so each choice of m - r blocks deals the
points into buckets and every near pair meets in one of them.  Inside a bucket
a vantage-point search finds the links: it measures all points against one,
joins its ball, and splits the rest by distance; points within r of the border
go to both sides, so no near pair is parted.

Very many variants of one text can crowd a bucket beyond what one task should
search.  Their points are spread instead: two points within r bits have a value
between them that is at most half of r from either, so they meet there, and no
value has more points around it than there are ways to flip that many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.llm.buffers import slices
from placecraft.llm.components import connected_components
from placecraft.session import ensure_checkpoint_dir

BITS = 64
#: Mean number of unrelated points in a bucket that blocks are chosen for.
BUCKET_POINTS = 64
#: Points that one task searches at a time, about.
SHARD_POINTS = 50_000
_LEAF = 64


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's ``words``-word shingles (XXH64, seed 42); without words it is 0.

    Only A-Z are lower-cased.  A text with fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words, 0) + 1
    ends = ends[min(words, len(tokens)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts[:last].tolist(), ends.tolist(), strict=True)]
    raw = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(raw), 8192):
        ones += np.unpackbits(raw[i : i + 8192], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(raw)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every whole text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"]
                )

    picked = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(of_batches, f"id {kind}, fingerprint long")


def spanning_links(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of positions at most ``radius`` bits apart that join all points such pairs join."""
    links: list[tuple[int, int]] = []
    waiting = [np.arange(len(points))]
    while waiting:
        part = waiting.pop()
        own = points[part]
        if len(part) <= _LEAF:
            near = np.bitwise_count(own[:, None] ^ own[None, :]) <= radius
            i, j = np.nonzero(np.triu(near, 1))
            links.extend(zip(part[i].tolist(), part[j].tolist(), strict=True))
            continue
        far = np.bitwise_count(own ^ own[0]).astype(np.int64)
        ball = far <= radius
        links.extend((int(part[0]), x) for x in part[ball][1:].tolist())
        # The ball is one group now.  Only points within twice the radius can still touch it; one link each is enough.
        rim = np.flatnonzero(~ball & (far <= 2 * radius))
        inside = np.flatnonzero(ball)
        for k in range(0, len(inside), 256):
            if not len(rim):
                break
            near = np.bitwise_count(own[rim][:, None] ^ own[inside[k : k + 256]][None, :]) <= radius
            met = near.any(axis=1)
            links.extend(
                zip(part[rim[met]].tolist(), part[inside[k + near[met].argmax(axis=1)]].tolist(), strict=True)
            )
            rim = rim[~met]
        rest, far = part[~ball], far[~ball]
        upto = np.cumsum(np.bincount(far, minlength=BITS + 1))
        inner = upto.astype(float)
        outer = len(rest) - np.concatenate((np.zeros(radius + 1), upto[: BITS - radius])).astype(float)
        cost = inner**2 + outer**2
        cut = int(cost.argmin())
        if len(rest) and cost[cut] < 0.9 * len(rest) ** 2:
            waiting += [rest[far <= cut], rest[far > cut - radius]]
        elif len(rest):
            waiting.append(rest)
    return links


def block_masks(points: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them."""
    for blocks in range(distance + 1, 2 * distance + 3):
        width = BITS * (blocks - distance) // blocks
        if points / 2**width <= BUCKET_POINTS or comb(blocks + 1, distance) > 100:
            break
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _between(distance: int) -> tuple[np.ndarray, int]:
    """The flips of up to half of ``distance`` bits, rounded up, and how many are within the half rounded down."""
    sizes = range(distance - distance // 2 + 1)
    flips = [sum(1 << b for b in bits) for n in sizes for bits in combinations(range(BITS), n)]
    return np.array(flips, np.uint64), sum(comb(BITS, n) for n in range(distance // 2 + 1))


def _links_by_middle(points: DataFrame, distance: int) -> DataFrame:
    """(a, b) links between ``points`` that meet at a value between them; groups are bounded by the number of flips."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, inner = _between(distance)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k in range(0, len(values), 64):
                part = values[k : k + 64]
                columns = (
                    np.repeat(part, len(flips)).view(np.int64),
                    (part[:, None] ^ flips).ravel().view(np.int64),
                    np.tile(np.arange(len(flips)) < inner, len(part)),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fingerprint", "middle", "inner"])

    met = points.mapInArrow(spread, "fingerprint long, middle long, inner boolean").groupBy("middle")
    stars = met.agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all"))
    return stars.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_links(points: DataFrame, distance: int, crowd: int | None = None) -> DataFrame:
    """(a, b) links that join the distinct ``fingerprint`` values as all pairs within ``distance`` bits do.

    Buckets with more than ``crowd`` points are not searched by one task but
    joined by the values between their points; by default that is where
    searching would cost more.
    """
    count = points.count()
    masks = block_masks(count, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = max(1, count * len(masks) // SHARD_POINTS)
    if crowd is None:
        crowd = 10 * sum(comb(BITS, n) for n in range(distance - distance // 2 + 1))
    dealt = points.select(
        "fingerprint",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
        ).alias("bucket"),
    ).select("fingerprint", "bucket.*")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((rows["fingerprint"], rows["key"], rows["mask"]))
        values = rows["fingerprint"].to_numpy()[order]
        mask, key = rows["mask"].to_numpy()[order], rows["key"].to_numpy()[order]
        cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
        found = []
        for part in np.split(values, cuts):
            if len(part) > 1:
                found += [(part[i], part[j]) for i, j in spanning_links(part.view(np.uint64), distance)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    shard = F.pmod(F.xxhash64("mask", "key"), F.lit(shards)).alias("shard")
    sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"))
    crowded = sizes.where(F.col("n") > crowd).select("mask", "key").checkpoint()
    if crowded.isEmpty():
        return dealt.groupBy(shard).applyInPandas(search, "a long, b long")
    searched = dealt.join(crowded, ["mask", "key"], "left_anti").groupBy(shard).applyInPandas(search, "a long, b long")
    spread = dealt.join(crowded, ["mask", "key"], "left_semi").select("fingerprint").distinct()
    return searched.unionByName(_links_by_middle(spread, distance))


def near_duplicate_groups(
    documents: DataFrame, words: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest id that links of at most ``distance`` differing bits reach.
    Rows keep their number: repeated rows stay repeated, null and empty texts
    have fingerprint 0, and a null id is returned but never names a group
    unless the group has no other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, words, id_col, text_col).checkpoint()
    points = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(points.select("fingerprint"), distance), "a", "b")
    rooted = points.join(groups, points["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
