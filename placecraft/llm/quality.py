"""Text quality by logistic regression on hashed word n-grams.

Training follows the regularised leader (FTRL-Proximal) over a bounded sample
of labelled texts in one task.  Scoring is one pass over the documents: hash
the n-grams, look up their weights, sum by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.llm.buffers import PrefixHash, joined, mix, slices

#: An n-gram's value is this times its share of the text's n-grams.
_SCALE = 20.0
#: Stands for a word that repeats the one before it.
_AGAIN = np.uint64(0x5851F42D4C957F2D)

_KIND = np.full(256, 2, np.uint8)  # 2: other signs
_KIND[list(b" \t\n\r\v\f")] = 0
_KIND[list(b"'0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = 1
_KIND[128:] = 1


@dataclass(frozen=True)
class Model:
    """Weights by hashed n-gram, the constant term last."""

    weights: np.ndarray
    words: int

    @property
    def bits(self) -> int:
        return (len(self.weights) - 1).bit_length() - 1


def ngrams(column: pa.Array, words: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every n-gram of 1 to ``words`` words; a run of signs between words is a word too."""
    raw, bounds = joined(column)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _KIND[raw]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    word = kind[cuts[:-1]] > 0
    start, end = cuts[:-1][word], cuts[1:][word]
    row = np.searchsorted(bounds, start, side="right") - 1
    hashes = PrefixHash(raw)(start, end)
    again = np.zeros(len(start), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    hashes[again] = _AGAIN
    rows, slots, run = [row], [hashes], hashes
    for n in range(1, words):
        run = mix(run[:-1] * np.uint64(3) + hashes[n:])
        whole = row[n:] == row[: len(row) - n]
        rows.append(row[n:][whole])
        slots.append(run[whole])
    return np.concatenate(rows), (np.concatenate(slots) >> np.uint64(64 - bits)).astype(np.int64)


def _examples(words: int, bits: int):
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, slot = ngrams(part.column("text"), words, bits)
                key, count = np.unique(row << bits | slot, return_counts=True)
                cuts = np.searchsorted(key >> bits, np.arange(part.num_rows + 1)).astype(np.int32)
                share = _SCALE * count / np.maximum(np.bincount(row, minlength=1), 1)[key >> bits]
                slots = pa.ListArray.from_arrays(cuts, pa.array((key & (1 << bits) - 1).astype(np.int32)))
                values = pa.ListArray.from_arrays(cuts, pa.array(share.astype(np.float32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), slots, values], ["id", "label", "slots", "shares"]
                )

    return examples


def _follow_leader(size: int, epochs: int, rate: float, l1: float, l2: float):
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        z, n = np.zeros(size + 1), np.zeros(size + 1)

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

        examples = [
            (np.append(s, size), np.append(v, 1.0), y)
            for s, v, y in zip(rows["slots"], rows["shares"], rows["label"], strict=True)
        ]
        for _ in range(epochs):
            for slots, values, label in examples:
                w = weights(z[slots], n[slots])
                slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
                grown = n[slots] + slope**2
                z[slots] += slope - (np.sqrt(grown) - np.sqrt(n[slots])) / rate * w
                n[slots] = grown
        return pd.DataFrame({"weights": [weights(z, n).astype(np.float32).tobytes()]})

    return train


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 8_000,
    words: int = 2,
    bits: int = 18,
    epochs: int = 3,
    rate: float = 0.5,
    l1: float = 0.01,
    l2: float = 0.1,
) -> Model:
    """Fit on at most ``max_examples`` labelled documents, the first by a hash of their id.

    Labels are 0 or 1; rows with a null id or label are ignored.  Without any
    example every text scores one half.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(known), "id").select(F.xxhash64("id").alias("id"), "label", "text")
    fitted = (
        examples.mapInArrow(_examples(words, bits), "id long, label double, slots array<int>, shares array<float>")
        .groupBy(F.lit(0).alias("all"))
        .applyInPandas(_follow_leader(1 << bits, epochs, rate, l1, l2), "weights binary")
        .first()
    )
    weights = np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << bits) + 1, np.float32)
    return Model(weights, words)


def score_quality(documents: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score_col``, the probability of label 1, from each whole text.

    A null or empty text has no n-grams and scores by the constant term.  A
    column already named ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                row, slot = ngrams(part.column(text_col), fitted.words, fitted.bits)
                total = np.bincount(row, weights=fitted.weights[slot], minlength=part.num_rows)
                mean = _SCALE * total / np.maximum(np.bincount(row, minlength=part.num_rows), 1)
                scores = 1 / (1 + np.exp(-np.clip(mean + fitted.weights[-1], -35, 35)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score_col])

    kept = documents.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema
    return kept.mapInArrow(score, schema)
