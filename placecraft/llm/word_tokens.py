"""BPE ids of whole texts through a table of distinct words, and back.

Each task splits its texts into words, a block of many documents at a time,
and keeps the block's distinct words in a table.  Every word of the table is
encoded once, and its ids are joined back to all places of the word.  Most
words of a text are repeats, so little is left to encode, and no text or word
leaves its task.  Decoding joins each id with its piece of text.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from placecraft.llm.buffers import joined, slices
from placecraft.llm.tokens import encoding

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
END_OF_TEXT = b"<|endoftext|>"

_ALNUM = np.zeros(256, bool)
_ALNUM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?\"()-"]] = True


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes can be cut so that the parts encode to the ids of the whole.

    The vocabulary never merges across a space that follows anything but
    white space, nor across a mark that follows an ASCII letter or digit.
    After characters that may be white space beyond ASCII nothing is cut.
    """
    before = raw[:-1]
    solid = (before > 32) & (before < 127)
    # Two-byte characters from U+00C0 on are no white space.
    solid[1:] |= (before[1:] >= 0x80) & (raw[:-2] >= 0xC3) & (raw[:-2] < 0xE0)
    return np.flatnonzero((solid & (raw[1:] == 32)) | (_ALNUM[before] & _MARK[raw[1:]])) + 1


def _encoded(texts: pa.Array, ranks: str) -> pa.Array:
    raw, bounds = joined(texts)
    cut = np.zeros(len(raw) + 1, bool)
    cut[word_starts(raw)] = cut[bounds] = True
    starts = np.flatnonzero(cut)
    data = pa.py_buffer(np.ascontiguousarray(raw))
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), data)
    words = words.dictionary_encode()
    encode = encoding(ranks).encode_ordinary
    table = pa.array([encode(word) for word in words.dictionary.to_pylist()], pa.list_(pa.int32()))
    tokens = table.take(words.indices)
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(tokens).to_numpy(zero_copy_only=False)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, bounds)]), pc.list_flatten(tokens))


def encode(text: str, ranks: str) -> Column:
    """The ids of a column of whole texts, as an array; a null or empty text has none.

    Strings of special tokens are ordinary text.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK_BYTES)
        found = [_encoded(part.column("text"), ranks) for part in parts]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(encoded, "array<int>")(F.col(text))


@cache
def _pieces(ranks: str) -> pa.Array:
    """The bytes of every id, at its position; the id after the last rank ends a text."""
    book = encoding(ranks)
    known = [book.decode_single_token_bytes(i) for i in range(book.max_token_value + 1)]
    return pa.array([*known, END_OF_TEXT], pa.large_binary())


def decode(tokens: str, ranks: str) -> Column:
    """The text of a column of ids, each joined with its piece; a null has no text.

    Bytes that are no UTF-8, which only ids from elsewhere can give, become U+FFFD.
    """

    def looked_up(lists: pa.Array) -> pa.Array:
        # A null list may hide values; flattening leaves them out.
        found = _pieces(ranks).take(pc.list_flatten(lists))
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False)))).astype(np.int64)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bounds = sizes[np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), found.buffers()[2]])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        return pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts)

    return F.arrow_udf(looked_up, "string")(F.col(tokens))
