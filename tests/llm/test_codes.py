"""Vector codes, collocations and BPE by distinct words against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from placecraft.llm import collocations, queries, vector_codes, word_tokens


def plain_codes(vectors, parts, size, rounds):
    """Codes and errors of (id, vector) by measuring every entry; and all final entries."""
    rows = sorted((i, [math.floor(256 * x) for x in v]) for i, v in vectors)
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        found = [[nearest(c[p], books[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [c[p] for c, f in zip(cut, found, strict=True) if f[p] == k]
                if mine:
                    books[p][k] = tuple(sum(x) // len(mine) for x in zip(*mine, strict=True))
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(i, [k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(rows, found, strict=True)], books


@pytest.mark.parametrize("length,parts,size", [(12, 4, 5), (15, 3, 8), (6, 6, 40)])
def test_vector_codes_equal_the_plain_version(spark, length, parts, size):
    draw = random.Random(length)
    # Made-up vectors with many ties and repeated rows.
    vectors = [(i, [draw.randint(-4, 4) / 8 + draw.choice([0, 0.001]) for _ in range(length)]) for i in range(90)]
    odd = [(200, None), (201, [None] + [0.0] * (length - 1)), (202, [float("nan")] * length), (203, [float("inf")] * length)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, found string, code int")
    books = vector_codes.fit_codebooks(df.repartition(5), parts, size, rounds=2)
    want, entries = plain_codes(vectors, parts, size, 2)
    assert books.entries.tolist() == [[list(e) for e in book] for book in entries]
    assert books.sha256() == hashlib.sha256(",".join(str(x) for b in entries for e in b for x in e).encode()).hexdigest()
    rows = vector_codes.encode_vectors(df, books).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in rows) == want and all(r.found == "x" for r in rows)


def test_vector_codes_of_uneven_and_missing_vectors(spark):
    shape = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(1, [0.5, 0.25, 0.125]), (2, [0.5]), (2, []), (None, [1.0, 1.0, 1.0])], shape)
    coded = vector_codes.encode_vectors(df, vector_codes.fit_codebooks(df, parts=2, size=4)).collect()
    assert len(coded) == 4 and all(r.error == 0 for r in coded)
    none = df.where("false")
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).collect() == []


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rows = np.random.default_rng(1).integers(-99, 99, (40, 5))
    out = vector_codes.walsh_hadamard(rows)
    assert (((out[:1] - out) ** 2).sum(axis=1) == 8 * ((rows[:1] - rows) ** 2).sum(axis=1)).all()
    basis = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64))
    assert np.count_nonzero(np.diff(basis, axis=0), axis=0).tolist() == list(range(8))


def test_pairs_are_counted_in_dense_and_sparse_tiles():
    draw = np.random.default_rng(2)
    numbers = np.concatenate([draw.integers(0, 60, 300_000), draw.integers(0, 10**7, 5_000), [5, 0, 0, 7]])
    first, second, n, pairs = collocations.count_pairs(numbers)
    want = Counter((a, b) for a, b in zip(numbers[:-1].tolist(), numbers[1:].tolist(), strict=True) if a and b)
    assert dict(zip(zip(first.tolist(), second.tolist(), strict=True), n.tolist(), strict=True)) == want
    at = pairs >= 0
    assert (first[pairs[at]] == numbers[:-1][at]).all() and (second[pairs[at]] == numbers[1:][at]).all()
    assert not (numbers[:-1][~at] * numbers[1:][~at]).any()
    assert all(len(x) == 0 for x in collocations.count_pairs(np.array([3])))


def plain_collocations(rows, max_words, min_count, top, covered):
    """The same by counting every phrase of every piece."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {}
        for q, a in candidates.items():
            for n in range(2, len(q)):
                for i in range(len(q) - n + 1):
                    inside[q[i : i + n]] = max(a, inside.get(q[i : i + n], 0))
        scored = []
        for p, a in candidates.items():
            if 100 * inside.get(p, -1) >= covered * a:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_every_block_of_words_has_a_file_of_its_own(spark, monkeypatch):
    tables = []
    saved = collocations._saved
    monkeypatch.setattr(collocations, "_saved", lambda *a, **k: tables.append(saved(*a, **k)) or tables[-1])
    rows = [(f"l{k % 5}", "one two three " * 20) for k in range(20)]
    collocations.phrase_counts(spark.createDataFrame(rows, "lang string, text string").coalesce(1))
    blocks = [t for t in tables if "block" in t.columns and {"positions", "numbers"} & set(t.columns)]
    assert len(blocks) == 2
    for table in blocks:
        files = table.groupBy(F.input_file_name()).count().collect()
        assert len(files) >= 5 and all(f["count"] == 1 for f in files)


@pytest.mark.parametrize("max_words,top", [(2, 1000), (3, 25), (5, 1000)])
def test_collocations_equal_the_plain_version(spark, max_words, top):
    draw = random.Random(max_words)
    # Made-up texts: few words, repeated phrases, pieces, nulls and characters beyond ASCII.
    phrases = ["New York City", "ünï cödé", "a a a a", "x\ty", "one, two", "to be or not to be", "\x00 z", "Éa éa"]
    texts = [draw.choice([" ", ". ", "\n", "  "]).join(draw.choices(phrases, k=draw.randint(1, 12))) for _ in range(200)]
    rows = [(draw.choice(["en", "fr", None, "und"]), t) for t in texts] + [("en", None), ("en", ""), ("de", "alone"), ("en", " .\n")]
    df = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, rank int, phrase string")
    got = collocations.collocations(df.repartition(6), max_words, min_count=4, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, max_words, 4, top, 50)
    assert got and collocations.collocations(df.where("false")).collect() == []


def test_large_counts_score_exactly(spark):
    from pyspark.sql import functions as F

    a, l, r = 3_000_000_019, 3_000_000_021, 9_000_000_001
    df = spark.createDataFrame([([l, a], [r, a])], "starts array<long>, ends array<long>")
    score = df.withColumn("a", F.lit(a).cast("decimal(19,0)")).select(collocations._cut(1, 2).alias("c")).first().c.score
    assert score == 1000000 * a * a // (l * r)


@pytest.fixture(scope="module")
def library(ranks):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    made.encode_special_tokens = True
    return made


def test_round_trip_equals_the_tokenizers_library(spark, documents, sf001, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: r for r in queries.encoded_round_trip(spark, sf001).collect()}
    texts = documents.select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = digest(library.decode(ids, skip_special_tokens=False))
        assert tuple(rows[doc_id]) == (doc_id, len(ids), digest(",".join(map(str, ids))), decoded)


def test_odd_texts_encode_like_the_library(spark, odd_documents, no_documents, ranks, library):
    draw = random.Random(3)
    signs = ["a", "Bc", "'s", "'", " ", "  ", "\n", "\t", " ", " ", "　", "\u0085", " ", "é", "é", "12", "½", ".", ",", "-", "(", "汉", "\U0001f600", "\x00", "<|endoftext|>", "\x1c"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(3000)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = made.select("doc_id", word_tokens.encode("text", ranks).alias("tokens"))
    for r in encoded.withColumn("text", word_tokens.decode("tokens", ranks)).collect():
        assert (r.tokens, r.text) == (library.encode(texts[r.doc_id], add_special_tokens=False).ids, texts[r.doc_id])
    odd = odd_documents.withColumn("tokens", word_tokens.encode("text", ranks))
    found = Counter((r.doc_id, len(r.tokens)) for r in odd.collect())
    assert found == Counter((i, len(library.encode(t or "").ids)) for i, t in odd_documents.select("doc_id", "text").collect())
    assert no_documents.select(word_tokens.encode("text", ranks)).collect() == []


def test_any_ids_decode(spark, ranks):
    df = spark.createDataFrame([([220, 50256],), ([],), (None,), ([174],)], "tokens array<int>")
    assert [r[0] for r in df.select(word_tokens.decode("tokens", ranks)).collect()] == [" <|endoftext|>", "", None, "�"]
