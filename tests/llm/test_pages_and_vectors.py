"""Page extraction on held-out pages, embeddings against brute force, and the pipeline end to end."""

import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from placecraft.llm import components, pages, queries, vectors


@pytest.fixture(scope="module")
def labeller():
    return pages.train_labeller(pages.example_pages())


def test_labels_of_held_out_pages(labeller):
    right = total = 0
    for blocks, labels in pages.example_pages(200, seed=77):
        right += sum(a == b for a, b in zip(labeller.label(blocks), labels, strict=True))
        total += len(labels)
    assert right >= 0.98 * total


def test_article_of_whole_pages(spark, sf001):
    got = {r.page_id: r.text for r in queries.page_texts(spark, sf001).collect()}
    for page in spark.read.parquet(f"{sf001}/pages.parquet").collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", page.html, re.S)[1].replace("<br>", " ")
        blocks = [" ".join(unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert got[page.page_id] == "\n\n".join(b for b in blocks if b)


def test_blocks_of_untidy_markup():
    html = "<p class='a>b'>x &lt; y<br>z<p>sec<b>o</b>nd<script>if (a < b) '<p>no'</script> <!-- <p>no --><div>1 < 2</ul></div>end &amp;amp;"
    assert [b.text for b in pages.leaf_blocks(html)] == ["x < y z", "second", "1 < 2", "end &amp;"]
    assert pages.leaf_blocks(None) == pages.leaf_blocks("") == pages.leaf_blocks("<p> </p>") == []


def test_text_after_a_self_closed_icon_stays(labeller):
    before, after = "The harbour opens at six in the morning.", "Boats leave every hour until the evening."
    for icon in ("<svg/>", "<svg class='a/b' viewBox=\"0 0 9 9\" />", "<svg href=a/b><path d='M0'/><text>no</text></svg>"):
        page = f"<article><h1>Ferries</h1><p>{before}</p>{icon}<p>{after}</p></article><svg><text>no</text></svg>"
        assert pages.main_text(page, labeller) == f"Ferries\n\n{before}\n\n{after}"


def test_odd_pages(spark, labeller):
    rows = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (None, "<article><p>Hi there.", "t")], "page_id long, html string, text string")
    got = pages.extract_main_text(rows, labeller).orderBy("page_id").collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(None, "Hi there.", 9), (1, "", 0), (2, "", 0)]
    assert pages.extract_main_text(rows.where("false"), labeller).count() == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 24))
    near = centres[draw.integers(0, 40, 700)] + 0.2 * draw.standard_normal((700, 24))
    made = np.r_[near, near[:30], 2 * near[30:40], draw.standard_normal((300, 24))].astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [], [1.0, 2.0]]
    rows += [(len(made) + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.linked_embeddings(table, similarity=0.95).collect()}
    units = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    want = linked.sum(axis=1) - 1
    have = np.array([got[i].n_links for i in range(len(made))])
    assert (have <= want).all() and have.sum() >= 0.995 * want.sum()
    assert all(got[len(made) + i].n_links == 0 and got[len(made) + i].kept for i in range(len(odd)))
    label = np.arange(len(made))
    while ((lower := np.where(linked, label[None], 10**9).min(axis=1)) != label).any():
        label = lower
    assert np.mean([got[i].component_id == label[i] for i in range(len(made))]) > 0.99
    assert vectors.linked_embeddings(table.where("false")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((7, i) for i in range(8, 60)), (200, 201), (201, 202), (202, 200), (5, 5), (None, 3), (201, 200)]
    rows = spark.createDataFrame(links, "x long, y long")
    got = {r.node: r.component for r in components.connected_components(rows, "x", "y").collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {200: 200, 201: 200, 202: 200}
    assert got == want


def test_stages_keep_columns_and_take_effect(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = queries.read(spark, sf001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001).cache()
        assert after.columns == docs.columns and after.schema.simpleString() == docs.schema.simpleString()
        assert after.count() > 0
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert packed.where("piece = 0").count() == docs.count()
