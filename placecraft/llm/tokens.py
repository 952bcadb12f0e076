"""Byte-level BPE token ids of whole texts, from a public rank file."""

from __future__ import annotations

import base64
import os
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.files import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

from placecraft.llm.buffers import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder, read once by each Python worker.  Strings of special tokens are ordinary text."""
    if not os.path.exists(path):
        path = SparkFiles.get(os.path.basename(path))
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(ranks: str, text: str = "text") -> Column:
    """How many ids each text is encoded to; a null text has none."""

    def count(texts: pa.Array) -> pa.Array:
        encode = encoding(ranks).encode_ordinary
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array([len(encode(x or "")) for part in parts for x in part.column("text").to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))
