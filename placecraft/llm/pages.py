"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text that no block-level tag
divides.  Each block is described by the tags, classes and roles around it and
by its text.  The model scores every block as article or not, and every step
from one block to the next, apart for blocks in the same box of the page and in
different ones.  So a block is judged with its neighbours; the best labelling
of the whole page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from html import unescape
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placecraft.llm.buffers import free_name, slices

#: Elements whose content is never text of the page.  Of these, only an svg may close itself.
_SILENT = "script|style|template|noscript|title|svg|iframe|object"
#: Attributes up to the end of a tag.  Quotes only count after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+')|=|/(?!>))*+/>"""
    rf"|<({_SILENT})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p"
    " pre section table ul".split()
)
#: Elements that shape text; any other one is a box of the page.
_TEXTUAL = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th blockquote pre figure figcaption option".split()
)
#: Marks blocks right inside an element for articles, in no other box and under no other name.
_DIRECT = "direct"
#: What notices, adverts, forms and footers say, in the languages at hand.
BOILERPLATE = (
    "cookie", "privacy", "newsletter", "subscribe", "sign up", "log in", "share this", "advertisement", "sponsored",
    "all rights reserved", "datenschutz", "abonnieren", "anmelden", "anzeige", "impressum", "alle rechte vorbehalten",
    "confidentialité", "s'abonner", "publicité", "connexion", "tous droits réservés",
    "privacidad", "suscríbete", "publicidad", "iniciar sesión", "todos los derechos reservados",
)
_SAYS = re.compile("|".join(BOILERPLATE), re.I)


@dataclass(frozen=True)
class Block:
    """``box`` tells apart the boxes of a page; ``linked`` is the share of the text inside links."""

    text: str
    around: tuple[str, ...]
    linked: float
    box: int


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space turned into single spaces; blocks without text are left out."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], int]] = []
    around: tuple[str, ...] = ()
    box = boxes = 0
    parts: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, around, min(1.0, linked / len(text)), box))
        parts.clear()
        linked = 0

    def pop(at: int) -> None:
        nonlocal around, box
        del stack[at:]
        around, box = stack[-1][1:] if stack else ((), 0)

    position = 0
    for found in _MARKUP.finditer(html):
        if found.start() > position:
            piece = html[position : found.start()]
            parts.append(piece)
            if links:
                linked += len(piece)
        position = found.end()
        if found[3] is None:
            continue
        tag = found[3].lower()
        if tag in _INLINE:
            if tag == "a":
                links = int(not found[2])
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if found[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                pop(at)
            continue
        if tag in _ENDS_PARAGRAPH and stack and stack[-1][0] == "p" or tag in _SIBLINGS and stack and stack[-1][0] == tag:
            pop(len(stack) - 1)
        if tag not in _EMPTY:
            names = [(m[1] or m[2] or m[3] or "") for m in _NAMES.finditer(found[4])]
            own = [f"<{tag}>", *(w.lower() for n in names for w in _WORD.findall(n))]
            # Inside an article, tags and words in names say less than outside; whole names say the same.
            if any(t in ("article", "main") for t, *_ in stack):
                own = [f"in {x}" for x in own]
            around = tuple(dict.fromkeys((*around, *own, *(f"={n.lower()}" for x in names for n in x.split()))))
            if tag not in _TEXTUAL:
                box = boxes = boxes + 1
            if tag not in _TEXTUAL or any(names):
                around = tuple(x for x in around if x != _DIRECT) + (_DIRECT,) * (tag in ("article", "main"))
            stack.append((tag, around, box))
    parts.append(html[position:])
    close()
    return blocks


_LENGTHS = (2, 4, 8, 16, 32, 64)


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    features = [f"words:{sum(words >= n for n in _LENGTHS)}", f"links:{round(3 * block.linked)}"]
    if block.text[-1] in ".!?…\"”»":
        features.append("sentence")
    if "©" in block.text:
        features.append("copyright")
    said = len(_SAYS.findall(block.text))
    if said:
        # Articles may end with a licence, so this says less right inside an element marked as one.
        place = "in " if _DIRECT in block.around else ""
        features.append(f"{place}boilerplate:{min(said, 3)}:{'long' if words >= 40 else 'short'}")
    return features


def _same_box(blocks: list[Block]) -> list[int]:
    """For every block but the first, 1 if it stands in the same box as the one before."""
    return [int(a.box == b.box) for a, b in zip(blocks, blocks[1:], strict=False)]


@dataclass(frozen=True)
class Labeller:
    """``weights``: what a feature adds to article over other.

    ``steps[same][a][b]``: what going from label a to b adds, in another box and in the same.
    """

    weights: dict[str, float]
    steps: tuple[tuple[tuple[float, float], tuple[float, float]], ...]

    def scores(self, blocks: Iterable[Block]) -> list[float]:
        known, seen = self.weights, {}
        scores = []
        for block in blocks:
            if block.around not in seen:
                seen[block.around] = sum(known.get(x, 0.0) for x in block.around)
            scores.append(known["bias"] + seen[block.around] + sum(known.get(x, 0.0) for x in text_features(block)))
        return scores

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks, by Viterbi's algorithm; ties go to other."""
        other = article = 0.0
        same = _same_box(blocks)
        back: list[tuple[bool, bool]] = []
        for i, score in enumerate(self.scores(blocks)):
            if i:
                (oo, oa), (ao, aa) = self.steps[same[i - 1]]
                from_article = article + ao > other + oo, article + aa > other + oa
                other, article = max(article + ao, other + oo), max(article + aa, other + oa)
                back.append(from_article)
            article += score
        label = article > other
        labels = [label] if blocks else []
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return labels[::-1]


def train_labeller(
    pages: Iterable[tuple[list[Block], list[bool]]], epochs: int = 8, rate: float = 0.3, decay: float = 1e-4
) -> Labeller:
    """Fit by gradient steps on the likelihood of each page's labels (forward-backward)."""
    pages = [(b, y) for b, y in pages if b]
    names = {"bias": 0}
    rows = []
    for blocks, labels in pages:
        row = [[0, *(names.setdefault(x, len(names)) for x in (*b.around, *text_features(b)))] for b in blocks]
        rows.append((np.fromiter(chain(*row), np.int64), np.repeat(np.arange(len(row)), [len(r) for r in row]), labels, np.array(_same_box(blocks), int)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2, 2))
    for epoch in range(epochs):
        pace = rate / (1 + epoch)
        for features, owner, labels, same in rows:
            n, y = len(labels), np.array(labels, int)
            emit = np.zeros((n, 2))
            emit[:, 1] = np.bincount(owner, weights[features], n)
            ahead, behind = emit.copy(), np.zeros((n, 2))
            for i in range(1, n):
                ahead[i] += np.logaddexp(ahead[i - 1, 0] + steps[same[i - 1], 0], ahead[i - 1, 1] + steps[same[i - 1], 1])
            for i in range(n - 2, -1, -1):
                after = emit[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(steps[same[i], :, 0] + after[0], steps[same[i], :, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            share = np.exp(ahead + behind - total)[:, 1]
            np.add.at(weights, features, pace * (y - share)[owner])
            weights *= 1 - pace * decay
            gain = -np.exp(ahead[:-1, :, None] + steps[same] + (emit + behind)[1:, None, :] - total)
            gain[np.arange(n - 1), y[:-1], y[1:]] += 1
            np.add.at(steps, same, pace * gain / n)
    return Labeller({x: float(weights[i]) for x, i in names.items()}, tuple(tuple(map(tuple, x)) for x in steps.tolist()))


#: What surrounds articles on web pages: element, then usual class names.  An empty name stands for none.
SURROUNDINGS = {
    "menu": (("nav", "div", "ul"), ("menu", "navigation", "navbar", "nav", "breadcrumbs", "main-menu", "tabs", "")),
    "header": (("header", "div"), ("header", "site-header", "masthead", "top-bar", "banner", "branding")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "colophon", "bottom", "legal")),
    "sidebar": (("aside", "div"), ("sidebar", "related", "widget", "aside", "popular", "trending", "recommended", "more-links")),
    "notice": (("div", "section"), ("cookie-notice", "cookie-banner", "consent", "alert", "notice", "gdpr", "popup", "modal", "disclaimer")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor")),
    "form": (("form",), ("newsletter", "subscribe", "search", "login", "signup", "contact", "")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "responses", "replies", "discussion", "reader-comments", "comment")),
    "share": (("div", "ul"), ("share", "social", "share-buttons", "follow-us")),
}
ARTICLES = (("article", "main", "div", "section"), ("content", "post", "entry-content", "article-body", "story", "text", "main", "article", "post-content", ""))


#: Surroundings that their text and place give away, so that their names may say nothing.
_PLAIN = ("menu", "header", "footer", "notice", "advert", "form", "share")


def _said(draw: random.Random) -> str:
    return " ".join(draw.sample(BOILERPLATE, draw.randint(1, 3)))


def example_pages(count: int = 800, seed: int = 3) -> Iterator[tuple[list[Block], list[bool]]]:
    """Labelled pages built from the rules above, with made-up words.

    Articles hold headings and lists of all kinds and boxes named after their
    subject, which may sound like a notice or an advert.  Surroundings often
    have names without a meaning, or none.
    """
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choices("aeinorstl", k=draw.randint(2, 9)))

    def text(low: int, high: int, end: str = ".") -> str:
        return " ".join(word() for _ in range(draw.randint(low, high))) + end

    def element(tag: str, name: str, inner: str) -> str:
        named = f' {draw.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f"<{tag}{named}>{inner}</{tag}>"

    def heading(low: int) -> str:
        level = draw.randint(low, 6)
        return f"<h{level}>{text(1, 8, draw.choice(('', '', '?', ':')))}</h{level}>"

    def around(kind: str) -> str:
        tags, names = SURROUNDINGS[kind]
        tag, name = draw.choice(tags), draw.choice(names)
        if kind in _PLAIN and draw.random() < 0.4:
            name = draw.choice(("", f"{word()[:3]}-{draw.randint(1, 99)}", word()))
        elif tag in ("div", "ul", "ol", "section") and not name:
            name = names[0]
        if kind in ("menu", "share") or kind == "sidebar" and draw.random() < 0.5:
            inner = "".join(f'<li><a href="/x">{text(1, 4, "")}</a></li>' for _ in range(draw.randint(2, 7)))
            return element(tag, name, inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>")
        if kind == "footer":
            line = draw.choice((f"&copy; {text(2, 25)}", f"&copy; {text(1, 5)} {_said(draw)}", f"{text(1, 9)} {_said(draw)}."))
            return element(tag, name, draw.choice(("{}", "<p>{}</p>")).format(line))
        telling = name in names and name
        most = 60 if telling and kind in ("comments", "advert", "notice", "sidebar") else 12
        rows = "".join(
            draw.choice(("<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "{}")).format(
                text(2, most) if telling and draw.random() < 0.6 else f"{text(1, 9, '')} {_said(draw)} {text(1, 9)}"
            )
            for _ in range(draw.randint(1, 4))
        )
        button = f"<button>{draw.choice((text(1, 2, ''), 'OK', _said(draw)))}</button>"
        if kind == "notice" and draw.random() < 0.5:
            rows += button
        return element(tag, name, f"<label>{text(1, 3, '')}</label>{rows}{button}" if kind == "form" else rows)

    def part() -> str:
        """A piece of an article."""
        items = "".join(f"<li>{text(1, draw.choice((6, 30)), draw.choice(('', '.')))}</li>" for _ in range(draw.randint(2, 6)))
        return draw.choices(
            (f"<p>{text(1, 90)}</p>", heading(2), f"<{draw.choice(('ul', 'ol'))}>{items}</ul>",
             f"<blockquote><p>{text(4, 40)}</p></blockquote>", f"<div>{text(5, 60)}</div>", f"<pre>{text(3, 30, '')}</pre>",
             f"<table><tr><th>{text(1, 3, '')}</th><td>{text(1, 5, '')}</td></tr></table>",
             f"<figure><figcaption>{text(3, 15)}</figcaption></figure>", f"<p>{text(9, 60, '')} {draw.choice(BOILERPLATE)} {text(9, 60)}</p>",
             f"<p>{text(1, 9, '')} <a href='/x'>{text(1, 4, '')}</a> {text(1, 9, '')} <a href='/y'>{text(1, 4, '')}</a>{text(0, 9)}</p>"),
            (12, 3, 1.5, 1, 2, 0.5, 0.5, 0.5, 0.3, 1),
        )[0]

    def titled_box() -> str:
        """A part of the article in a box that is named after its subject."""
        usual = draw.choice([n for _, names in SURROUNDINGS.values() for n in names if n])
        name = draw.choice((f"{usual}-{word()}", f"{word()}-{usual}", word(), "", "row", "text", "section", "body"))
        return element(draw.choice(("div", "section")), name, heading(2) * draw.randint(0, 1) + "".join(part() for _ in range(draw.randint(1, 4))))

    kinds = list(SURROUNDINGS)
    for _ in range(count):
        body = []
        for i in range(draw.randint(1, 12)):
            if i and draw.random() < 0.12:
                body.append((around(draw.choice(("advert", "sidebar", "form", "share", "notice"))), False))
            body.append((titled_box() if draw.random() < 0.15 else part(), True))
        if draw.random() < 0.3:
            body.append((around("comments"), False))
        title = [(f"<h1>{text(2, 12, '')}</h1>", True)] if draw.random() < 0.9 else []
        tag, name = draw.choice(ARTICLES[0]), draw.choice(ARTICLES[1])
        if tag == "article" and draw.random() < 0.4:
            # Licences are part of a text that is marked as an article.
            body.insert(draw.randint(0, len(body)), (f"<p>{f'{text(0, 5, "")} {_said(draw)}.'.strip()}</p>", True))
        opened, closed = f'<{tag} class="{name}">' if name else f"<{tag}>", f"</{tag}>"
        if draw.random() < 0.15:
            opened = closed = ""
        before = [(around(k), False) for k in draw.sample(kinds, draw.randint(0, 4)) if k not in ("footer", "comments")]
        after = [(around(k), False) for k in draw.sample(kinds, draw.randint(0, 4)) if k != "header"]
        page = [("<html><body>", False), *before, (opened, False), *title, *body, (closed, False), *after]
        # A marker tells which blocks are the article's; it is taken out again before learning.
        blocks = leaf_blocks("".join(re.sub(r">(?=[^<\s])", ">\x01", piece) if main else piece for piece, main in page))
        yield (
            [replace(b, text=b.text.replace("\x01", "")) for b in blocks],
            ["\x01" in b.text for b in blocks],
        )


def main_text(html: str | None, labeller: Labeller) -> str:
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, labeller.label(blocks), strict=True) if main)


def extract_main_text(
    pages: DataFrame, labeller: Labeller, html_col: str = "html", text_col: str = "text", count_col: str = "n_chars"
) -> DataFrame:
    """``pages`` with the article's text in place of ``html_col``, and its length in code points.

    Blocks are joined by an empty line.  A null or empty page, or one without
    an article, has an empty text.  Columns already named like the new ones
    are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col, count_col)]
    source = pages.select(*kept, F.col(html_col).alias(html := free_name(pages, "html")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html, 8 << 20):
                texts = [main_text(page, shared.value) for page in part.column(html).to_pylist()]
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], text_col, count_col])

    schema = source.drop(html).withColumns({text_col: F.lit(""), count_col: F.lit(0).cast("long")}).schema
    return source.mapInArrow(extract, schema)
