"""Words that stand together far more often than their own counts suggest.

Frequent words are numbered by falling frequency, so the pairs of common words
lie close together in the plane of (first, second).  The plane is cut into
square tiles.  A tile with many pairs is counted in a dense array addressed by
the pair itself, and the sparse tiles of a block share one sorted list of
coordinates.  Frequent pairs are numbered by frequency in turn, and a phrase
of one more word is again a pair: two frequent phrases that overlap in all but
their outer words.

Counts and numbers pass between a block of texts and the whole corpus as one
row for each distinct word or pair of the block, so no word is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placecraft.llm.buffers import joined, slices
from placecraft.operators.numbering import number_rows
from placecraft.session import fresh_dir

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: Side of a tile, and the share of its cells from which it is counted densely.
TILE = 1024
_DENSE = 1 / 8

#: Kinds of bytes: part of a word (0), between words (1), end of a piece (2).
_KIND = np.zeros(256, np.uint8)
_KIND[[*b" \t"]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, and whether each begins a piece (no phrase crosses into it)."""
    raw, bounds = joined(texts)
    kind = _KIND[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    inside = kind == 0
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    piece = np.cumsum((kind == 2) | edge[:-1])[start]
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(_LOWER[raw[inside]]))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), data)
    return words.dictionary_encode(), np.diff(piece, prepend=0) > 0


def count_pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct neighbours in a sequence: (first, second, count), and each position's pair.

    A 0 in the sequence is a gap, and positions at a gap have the pair -1.
    The order of the pairs depends on the sequence alone.
    """
    first, second = numbers[:-1], numbers[1:]
    at = np.flatnonzero((first > 0) & (second > 0))
    first, second = first[at], second[at]
    pairs = np.full(max(len(numbers) - 1, 0), -1, np.int64)
    columns = int(numbers.max(initial=0)) // TILE + 1
    tiles, tile, sizes = np.unique(first // TILE * columns + second // TILE, return_inverse=True, return_counts=True)
    cell = first % TILE * TILE + second % TILE
    dense = sizes >= _DENSE * TILE * TILE
    found, counts, known = [], [], 0
    for k in np.flatnonzero(dense):
        mine = np.flatnonzero(tile == k)
        table = np.bincount(cell[mine], minlength=TILE * TILE)
        filled = np.flatnonzero(table)
        found.append(k * TILE * TILE + filled)
        counts.append(table[filled])
        table[filled] = np.arange(known, known + len(filled))
        pairs[at[mine]] = table[cell[mine]]
        known += len(filled)
    rest = np.flatnonzero(~dense[tile])
    coordinates, order, n = np.unique(tile[rest] * TILE * TILE + cell[rest], return_inverse=True, return_counts=True)
    pairs[at[rest]] = known + order
    cells, counts = np.concatenate([*found, coordinates]), np.concatenate([*counts, n])
    if not len(cells):
        return cells, cells, cells, pairs
    across, down = tiles[cells // (TILE * TILE)] % columns, tiles[cells // (TILE * TILE)] // columns
    return down * TILE + cells // TILE % TILE, across * TILE + cells % TILE, counts, pairs


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _values(block: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = block.column(name)
    return pc.list_flatten(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).to_numpy()


def _saved(rows: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").option("maxRecordsPerFile", rows_a_file).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _saved_blocks(blocks: DataFrame, name: str) -> DataFrame:
    """``blocks``, one in each file: a reader holds thousands of rows of a file at once, however long their lists are."""
    return _saved(blocks, name, rows_a_file=1)


def _word_blocks(documents: DataFrame, text_col: str, group_col: str, no_group: str) -> DataFrame:
    """One row per block and group: its distinct words, their counts, and all words as positions (-1: a gap)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                for group in pc.unique(part.column("group")).to_pylist():
                    words, begins = words_of(part.filter(pc.equal(part.column("group"), group)).column("text"))
                    positions = words.indices.to_numpy().astype(np.int32)
                    counts = np.bincount(positions, minlength=len(words.dictionary)).astype(np.int64)
                    positions = np.insert(positions, np.flatnonzero(begins), -1)
                    columns = [pa.array(positions), words.dictionary.cast(pa.string()), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([group]), *map(_list, columns)],
                        ["block", "group", "positions", "words", "counts"],
                    )
                    block += 1

    group = F.coalesce(F.col(group_col).cast("string"), F.lit(no_group))
    shape = "block long, group string, positions array<int>, words array<string>, counts array<long>"
    return documents.select(F.col(text_col).alias("text"), group.alias("group")).mapInArrow(split, shape)


def _pair_rows(blocks: DataFrame) -> DataFrame:
    """(block, group, position, first, second, n): the distinct pairs of each block's numbers."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                first, second, n, _ = count_pairs(_values(row, "numbers"))
                same = [pa.array(np.zeros(len(n), np.int32))] * 2
                block, group = (row.column(c).take(x) for c, x in zip(("block", "group"), same, strict=True))
                position = pa.array(np.arange(len(n), dtype=np.int32))
                columns = [block, group, position, pa.array(first), pa.array(second), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "group", "position", "first", "second", "n"])

    return blocks.mapInArrow(counted, "block long, group string, position int, first long, second long, n long")


def _frequent(rows: DataFrame, keys: list[str], min_count: int, name: str) -> DataFrame:
    """The rows whose ``n`` adds up to ``min_count`` over all blocks, with that ``total``."""
    total = F.sum("n").over(Window.partitionBy(*keys))
    return _saved(rows.withColumn("total", total).where(F.col("total") >= min_count).drop("n"), name)


def _renumbered(
    blocks: DataFrame, rows: DataFrame, phrases: DataFrame, keys: list[str], places: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """(block, group, ``numbers``): the phrase that starts at each place of a block; 0 where none is frequent."""

    def put_back(block: pa.Table, found: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({"block": pa.array([], pa.int64()), "group": pa.array([], pa.string()),
                             "numbers": pa.array([], pa.list_(pa.int64()))})
        at = places(block)
        numbers = np.zeros(int(at.max(initial=0)) + 2, np.int64)
        numbers[found.column("position").to_numpy()] = found.column("id").to_numpy()
        numbers[-1] = 0  # where -1 points
        return pa.table({"block": block.column("block"), "group": block.column("group"),
                         "numbers": _list(pa.array(numbers[at]))})

    ids = rows.join(phrases.select("id", *keys), keys).select("block", "position", "id")
    return (
        blocks.groupBy("block")
        .cogroup(ids.groupBy("block"))
        .applyInArrow(put_back, "block long, group string, numbers array<long>")
    )


def phrase_counts(
    documents: DataFrame, max_words: int = 3, min_count: int = 10,
    text_col: str = "text", group_col: str = "lang", no_group: str = "und",
) -> tuple[DataFrame, list[DataFrame]]:
    """How often words and phrases occur in each group of texts.

    Returns (group, n_words) and one table for each number of words: ``id``,
    ``group``, ``phrase``, the ids ``first`` and ``second`` of the phrases
    without its last and first word, and ``starts`` and ``ends``, the counts
    of its first and of its last 1, 2, ... words up to the whole.
    """
    blocks = _saved_blocks(_word_blocks(documents, text_col, group_col, no_group), "word-blocks")
    sizes = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    n_words = blocks.groupBy("group").agg(F.sum(sizes).alias("n_words"))

    words = blocks.select("block", "group", F.posexplode(F.arrays_zip("words", "counts")).alias("position", "w"))
    words = words.select("block", "group", "position", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    keys = ["group", "word"]
    rows = _frequent(words, keys, min_count, "frequent-words")
    level = rows.groupBy(*keys).agg(F.max("total").alias("total"))
    level = number_rows(level, [F.col("group"), F.desc("total"), F.col("word")], "id", 1, "long", materialize=False)
    no_part = F.lit(None).cast("long")
    counts = F.array("total")
    levels = [
        level.select("id", "group", "word", F.col("word").alias("phrase"), F.col("word").alias("last"),
                     no_part.alias("first"), no_part.alias("second"), counts.alias("starts"), counts.alias("ends"))
    ]
    blocks = _renumbered(blocks.select("block", "group", "positions"), rows, levels[0], keys,
                         lambda block: _values(block, "positions"))

    keys = ["first", "second"]
    for k in range(2, max_words + 1):
        if k < max_words:
            blocks = _saved_blocks(blocks, f"numbers-{k}")
            rows = _frequent(_pair_rows(blocks), keys, min_count, f"frequent-phrases-{k}")
            level = rows.groupBy(*keys).agg(F.max("total").alias("total"))
        else:
            level = _pair_rows(blocks).groupBy(*keys).agg(F.sum("n").alias("total")).where(F.col("total") >= min_count)
        part = levels[-1].select("id", "group", "phrase", "last", "starts", "ends")
        one, two = part.alias("one"), part.alias("two")
        level = level.join(one, F.col("first") == F.col("one.id")).join(two, F.col("second") == F.col("two.id")).select(
            F.col("one.group").alias("group"), "first", "second", "total",
            F.concat_ws(" ", "one.phrase", "two.last").alias("phrase"), F.col("two.last").alias("last"),
            F.array_append("one.starts", F.col("total")).alias("starts"),
            F.array_append("two.ends", F.col("total")).alias("ends"),
        )
        order = [F.col("group"), F.desc("total"), F.col("phrase")]
        levels.append(number_rows(level, order, "id", 1, "long").drop("total"))
        if k < max_words:
            blocks = _renumbered(blocks, rows, levels[-1], keys, lambda block: count_pairs(_values(block, "numbers"))[3])
    return n_words, levels


def _cut(after: int, words: int) -> Column:
    """(score, after, l, r) of a phrase that is cut after some of its words; the division is exact."""
    left, right = f"starts[{after - 1}]", f"ends[{words - after - 1}]"
    score = F.expr(f"(1000000BD * a * a) div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))")
    return F.struct(score.alias("score"), F.lit(after).alias("after"), F.expr(left).alias("l"), F.expr(right).alias("r"))


def collocations(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, covered: int = 50,
    text_col: str = "text", group_col: str = "lang", no_group: str = "und",
) -> DataFrame:
    """The ``top`` phrases of each group by how far they exceed what their parts' counts suggest.

    A-Z are lower-cased, ``.,;:!?`` and line breaks end a piece of text, and
    blanks and tabs part its words.  Phrases have 2 to ``max_words`` words and
    occur at least ``min_count`` times.  Cut in two, a phrase of count a whose
    parts count l and r scores 1,000,000 * a * a / (l * r), rounded down; its
    weakest cut counts (of equal ones the first).  A phrase is left out if a
    longer one around it has at least ``covered`` per cent of its count.

    Columns: the group, rank, phrase, a, l, r, n (all words of the group) and
    score.  A null group is called ``no_group``; null, empty and repeated
    texts are texts like others, and without phrases there are no rows.
    """
    n_words, levels = phrase_counts(documents, max_words, min_count, text_col, group_col, no_group)
    kept = None
    for k, level in enumerate(levels[1:], start=2):
        found = level.withColumn("a", F.element_at("starts", -1).cast("decimal(19,0)"))
        cuts = [_cut(j, k) for j in range(1, k)]
        found = found.withColumn("cut", F.least(*cuts) if len(cuts) > 1 else cuts[0])
        if k < max_words:
            longer = levels[k].select(F.explode(F.array("first", "second")).alias("id"), F.element_at("starts", -1).alias("n"))
            most = longer.groupBy("id").agg(F.max("n").alias("longer"))
            found = found.join(most, "id", "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
            )
        found = found.select("group", "phrase", F.col("a").cast("long").alias("a"), "cut.l", "cut.r", "cut.score")
        kept = found if kept is None else kept.unionByName(found)
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), F.col("phrase"))
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(n_words, "group").select(
        F.col("group").alias(group_col), "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"
    )
