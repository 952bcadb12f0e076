"""Remove long strings that stand more than once in the corpus, byte for byte.

A string of ``length`` bytes is repeated if it also starts anywhere else.  To
meet its other copies, each such window is dealt by content: of all shorter
strings (grams) in it, the one with the least hash is its anchor, and equal
windows have equal anchors.  Neighbouring windows mostly share one, so a text
becomes a short list of segments, each the windows of one anchor.

Anchors that occur once settle their windows: nothing repeats.  Equal segments
settle theirs: everything does.  Only where an anchor has different segments
do tasks look at bytes, one text for each different segment.  There the
windows of an anchor are sorted as suffixes: prefix polynomial hashes and a
binary search give the common extension of two suffixes in a logarithmic
number of steps, a mergesort orders them by it, and equal windows end up side
by side, where their bytes are compared to rule out colliding hashes.

An anchor with more segments than one task should sort, such as a passage that
very many texts quote in different surroundings, is settled by counting its
windows by hash: counts combine before the shuffle, and no task holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.llm.buffers import PrefixHash, joined, slices
from placecraft.session import fresh_dir

#: Segments that one task sorts at a time, about.
_SHARD_SEGMENTS = 10_000
#: Different segments of one anchor that are sorted together.
_CROWD = 20_000
_WINDOWS_AT_ONCE = 1 << 20
_PLACE = (1 << 30) - 1


def segments(raw: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, first window, last window, anchor, anchor's hash) of every segment, by place in ``raw``."""
    width = length - gram + 1
    n = len(raw) - gram + 1
    if n < width:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(n)
    hashes = PrefixHash(raw)(at, at + gram)
    # The least hash in each window, the first of equals: van Herk's running minima over blocks of the width.
    ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    ranked[:n] = hashes & np.uint64(~_PLACE & (1 << 64) - 1) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - width + 1
    anchor = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(_PLACE)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:windows]
    valid = np.flatnonzero(at[:windows] + length <= bounds[row + 1])
    if not len(valid):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    chosen = anchor[valid]
    cut = np.flatnonzero(np.diff(chosen)) + 1
    first, last = valid[np.r_[0, cut]], valid[np.r_[cut - 1, len(valid) - 1]]
    return row[first], first, last, anchor[first], hashes[anchor[first]]


def _text_segments(length: int, gram: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, bounds = joined(part.column("text"))
                row, first, last, _, anchor_hash = segments(raw, bounds, length, gram)
                view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
                whole = [digest(view[a:z]) for a, z in zip(first.tolist(), (last + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(row)),
                        pa.array(anchor_hash.view(np.int64)),
                        pa.array(np.array(whole, np.uint64).view(np.int64)),
                        pa.array(first - bounds[row]),
                        pa.array((last - first).astype(np.int32)),
                    ],
                    ["key", "anchor", "content", "first", "more"],
                )

    return of_batches


def _common(hashes: PrefixHash, p: np.ndarray, q: np.ndarray, length: int) -> np.ndarray:
    """Length of the common extension of the suffixes at ``p`` and ``q``, up to ``length``."""
    sums, back = hashes.sums, hashes.back
    sp, sq, bp, bq = sums[p], sums[q], back[p], back[q]
    low, high = np.zeros(len(p), np.int64), np.full(len(p), length)
    for _ in range(length.bit_length()):
        middle = (low + high + 1) >> 1
        same = (sums[p + middle] - sp) * bp == (sums[q + middle] - sq) * bq
        low = np.where(same, middle, low)
        high = np.where(same, high, np.maximum(middle - 1, low))
    return low


def sort_suffixes(raw: np.ndarray, hashes: PrefixHash, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """``starts``, each group of consecutive ``sizes`` sorted by the ``length`` bytes from there.

    A stable mergesort of all groups at once: in each turn every suffix finds
    its place in the neighbouring run by binary search.
    """
    order = starts.copy()
    head = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    rank = np.arange(len(order)) - head
    width = 1
    while width < (sizes.max() if len(sizes) else 0):
        run = rank // width
        left = run % 2 == 0
        other = head + np.minimum((run ^ 1) * width, size)
        low, high = other.copy(), head + np.minimum(((run ^ 1) + 1) * width, size)
        for _ in range(width.bit_length()):
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            middle = (low[active] + high[active]) >> 1
            p, q = order[active], order[middle]
            same = _common(hashes, p, q, length)
            edge = np.minimum(same, length - 1)
            # Equal suffixes keep their order: those of the left run go first.
            before = np.where(same == length, ~left[active], raw[q + edge] < raw[p + edge])
            low[active] = np.where(before, middle + 1, low[active])
            high[active] = np.where(before, high[active], middle)
        place = head + run // 2 * 2 * width + rank % width + low - other
        merged = np.empty_like(order)
        merged[place] = order
        order = merged
        width *= 2
    return order


def repeated_windows(texts: list[bytes], group: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """For windows of ``texts`` in turn, whether another text of the same ``group`` has the same one.

    ``anchor`` is the anchor's place in each text; windows are compared only
    where they stand alike around it.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    windows = lengths - length + 1
    text = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.repeat(np.cumsum(lengths) - lengths, windows) + nth
    by = np.lexsort((anchor[text] - nth, group[text]))
    place, kind = (anchor[text] - nth)[by], group[text][by]
    head = np.r_[True, (place[1:] != place[:-1]) | (kind[1:] != kind[:-1])]
    sizes = np.diff(np.r_[np.flatnonzero(head), len(head)])
    shared = np.repeat(sizes, sizes) > 1
    by, sizes = by[shared], sizes[sizes > 1]
    found = np.zeros(len(text), bool)
    if not len(by):
        return found
    ordered = sort_suffixes(raw, hashes := PrefixHash(raw), start[by], sizes, length)
    p, q = ordered[:-1], ordered[1:]
    inside = np.ones(len(p), bool)
    inside[np.cumsum(sizes)[:-1] - 1] = False
    equal = np.flatnonzero(inside & (hashes(p, p + length) == hashes(q, q + length)))
    steps = np.arange(length)
    of_start = np.full(len(raw), -1)
    of_start[start] = np.arange(len(start))
    for k in range(0, len(equal), 1 << 14):
        pair = equal[k : k + (1 << 14)]
        a, b = p[pair], q[pair]
        same = (raw[a[:, None] + steps] == raw[b[:, None] + steps]).all(axis=1)
        found[of_start[a[same]]] = found[of_start[b[same]]] = True
    return found


def _sorted_shard(length: int, gram: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """The repeated bytes (key, start, end) in the segments of one shard."""
        rows = rows.sort_values("anchor", kind="stable")
        texts, group = rows["text"].tolist(), rows["anchor"].to_numpy()
        counts = np.array([len(t) for t in texts]) - length + 1
        heads = np.flatnonzero(np.r_[True, np.diff(group) != 0])
        part = (np.cumsum(counts) - counts)[heads] // _WINDOWS_AT_ONCE
        edges = [*heads[np.r_[True, np.diff(part) != 0]].tolist(), len(texts)]
        keys, firsts, anchors = (rows[c].to_numpy() for c in ("key", "first", "place"))
        found: list[tuple[int, int, int]] = []
        for a, z in zip(edges, edges[1:], strict=False):
            hit = repeated_windows(texts[a:z], group[a:z], anchors[a:z], length)
            owner = np.repeat(np.arange(a, z), counts[a:z])
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts[a:z]) - counts[a:z], counts[a:z])
            at = np.flatnonzero(hit)
            if len(at):
                cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
                start, end = at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]]
                base = firsts[owner[start]]
                found += zip(keys[owner[start]], base + nth[start], base + nth[end] + length, strict=True)
        return pd.DataFrame(found, columns=["key", "start", "end"], dtype="int64")

    return search


def _counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated bytes (key, start, end) in segments whose anchors are too crowded to be sorted in one task."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for key, anchor, first, text in zip(
                *(batch.column(c).to_pylist() for c in ("key", "anchor", "first", "text")), strict=True
            ):
                n = len(text) - length + 1
                hashes = np.array([digest(text[i : i + length]) for i in range(n)], np.uint64).view(np.int64)
                columns = np.full(n, key), np.full(n, anchor), first + np.arange(n), hashes
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "start", "window"])

    found = pieces.mapInArrow(windows, "key long, anchor long, start long, window long")
    repeated = found.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    hits = found.join(repeated, ["anchor", "window"])
    return hits.select("key", "start", (F.col("start") + length).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text and take them out."""
    for batch in batches:
        for part in slices(batch, "text"):
            columns: list[list] = [[], [], [], []]
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                raw, kept, upto, runs = text.encode(), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if start > upto or not runs:
                        runs += 1
                        kept.append(raw[upto:start])
                    upto = max(upto, end)
                kept.append(raw[upto:])
                left = b"".join(kept)
                values = len(raw) - len(left), runs, hashlib.sha256(left).hexdigest(), left
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.string()),
                    pa.array(columns[3], pa.binary()),
                ],
                ["key", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(texts: DataFrame, length: int, gram: int, crowd: int = _CROWD) -> tuple[DataFrame, DataFrame]:
    """Repeated bytes as (key, start, end), and the texts (key, text) that have any repeated anchor.

    ``texts`` has a ``key`` for each different row and its ``text``.
    """
    found = _stored(
        texts.mapInArrow(_text_segments(length, gram), "key long, anchor long, content long, first long, more int"),
        "segments",
    )
    contents = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("key").alias("key"),
        F.min_by("first", "key").alias("first"),
        F.min_by("more", "key").alias("more"),
    )
    anchors = contents.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("contents"))
    repeated = _stored(contents.join(anchors.where("`all` > 1"), "anchor"), "repeated")

    whole = found.join(repeated.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end")
    )
    # One text stands for all equal segments; it is looked at only where its anchor has others.
    asked = repeated.where("contents > 1").select("key", "anchor", "first", "more", (F.col("contents") > crowd).alias("crowded"))
    asked = asked.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "more", "crowded")).alias("asked"))
    touched = whole.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("whole"))
    marked = _stored(texts.join(asked.join(touched, "key", "full"), "key"), "marked")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "crowded", "first", "place", "text"]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    (key, s["anchor"], s["crowded"], s["first"], raw[s["first"] : s["first"] + s["more"] + length])
                    for key, text, wanted in zip(*(part.column(c).to_pylist() for c in ("key", "text", "asked")), strict=True)
                    for raw in [text.encode()]
                    for s in wanted
                ]
                key, anchor, crowded, at, pieces = zip(*rows, strict=True)
                bounds = np.cumsum([0, *map(len, pieces)])
                _, _, _, place, _ = segments(np.frombuffer(b"".join(pieces), np.uint8), bounds, length, gram)
                columns = key, anchor, crowded, at, place - bounds[:-1], pieces
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    pieces = (
        marked.where("asked is not null")
        .select("key", "text", "asked")
        .mapInArrow(cut_out, "key long, anchor long, crowded boolean, first long, place long, text binary")
    )
    shards = max(1, repeated.where("contents > 1").count() // _SHARD_SEGMENTS)
    partly = pieces.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(
        _sorted_shard(length, gram), "key long, start long, end long"
    )
    spans = marked.where("whole is not null").select("key", F.inline("whole")).unionByName(partly)
    if not repeated.where(F.col("contents") > crowd).isEmpty():
        spans = spans.unionByName(_counted_windows(pieces.where("crowded"), length))
    return spans, marked.select("key", "text")


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    gram: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = _CROWD,
) -> DataFrame:
    """Per document: id_col, n_bytes, n_removed, n_spans, kept_sha256 and kept.

    ``kept`` has the bytes that stay of a changed text and is null where the
    whole text stays. Every byte that a repeated string of ``length`` bytes covers is removed,
    all copies alike, and ``n_spans`` counts the runs of removed bytes.
    Strings end with their document.  A null text is empty; a repeated row
    is a copy like any other.  ``gram`` is the length of anchors, and
    anchors with more than ``crowd`` different segments are settled by counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    # Unique numbers tell documents apart without fail; rows under other ids are told apart by a hash.
    numbers = rows.schema["id"].dataType.typeName() in ("long", "integer", "short", "byte")
    if numbers and rows.groupBy("id").count().where("id is null or count > 1").isEmpty():
        rows = rows.withColumn("key", F.col("id").cast("long"))
    else:
        rows = rows.withColumn("key", F.xxhash64("id", "text"))
    spans, marked = repeated_spans(rows.select("key", "text"), length, gram, crowd)
    listed = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = (
        marked.join(listed, "key")
        .select("key", "text", "spans")
        .mapInArrow(_cut, "key long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .dropDuplicates(["key"])
    )
    plain = rows.select("id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("all"))
    return plain.join(cut, "key", "left").select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "all").alias("kept_sha256"),
        "kept",
    )
