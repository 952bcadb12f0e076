"""Articles of hand-written pages, laid out unlike the pages that the labeller learns from."""

import pytest

from placecraft.llm import pages

LONG = "The ferry to the island leaves the harbour every morning and takes about two hours when the sea is calm."
MORE = "Visitors should bring water, since the only well on the path to the lighthouse runs dry in late summer."

#: Made-up pages: name, html, and the blocks of the article.
LAYOUTS = {
    "h3 in an article": (f"<article><h1>Ferries</h1><p>{LONG}</p><h3>Prices</h3><p>{MORE}</p></article>", ["Ferries", LONG, "Prices", MORE]),
    "h4 and h5": (f"<main><h1>Ferries</h1><h4>When</h4><p>{LONG}</p><h5>How</h5><p>{MORE}</p></main>", ["Ferries", "When", LONG, "How", MORE]),
    "a box named like a notice": (f"<article><h1>Storms</h1><p>{LONG}</p><div class='alert-history'><p>{MORE}</p></div></article>", ["Storms", LONG, MORE]),
    "a section named like a sidebar": (f"<article><h1>Walks</h1><section id='popular-routes'><h2>Routes</h2><p>{LONG}</p></section><p>{MORE}</p></article>", ["Walks", "Routes", LONG, MORE]),
    "a notice without a telling name": (f"<div class='x1'><p>We use cookies. Read our privacy policy.</p><button>Accept</button></div><article><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p></article>", ["Ferries", LONG, MORE]),
    "a copyright line without names": (f"<body><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p><p>© 2024 Harbour Times. All rights reserved.</p></body>", ["Ferries", LONG, MORE]),
    "cut off inside a tag": (f"<article><h1>Ferries</h1><p>{LONG}</p><p>{MORE} <a href=\"http://example.com/a", ["Ferries", LONG, MORE]),
    "a stray quote": (f"<article><h1>Ferries</h1><p>{LONG}</p><p title=\"a\"b\">It is short.</p><p>{MORE}</p></article>", ["Ferries", LONG, "It is short.", MORE]),
    "a list in an article": (f"<article><h1>Packing</h1><p>{LONG}</p><ul><li>Water</li><li>A hat</li></ul><p>{MORE}</p></article>", ["Packing", LONG, "Water", "A hat", MORE]),
    "numbered steps": (f"<div class='post'><h1>Knots</h1><p>{LONG}</p><ol><li>Make a loop.</li><li>Pull it tight.</li></ol><p>{MORE}</p></div>", ["Knots", LONG, "Make a loop.", "Pull it tight.", MORE]),
    "a menu of divs": (f"<div class='css-12'><a href='/a'>Home</a></div><div class='css-12'><a href='/b'>News</a></div><div class='content'><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p></div>", ["Ferries", LONG, MORE]),
    "a menu without names": (f"<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Contact</a></li></ul><div><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p></div>", ["Ferries", LONG, MORE]),
    "links in a paragraph": (f"<article><h1>Ferries</h1><p>{LONG}</p><p>See the <a href='/t'>timetable</a> of the <a href='/h'>harbour</a>.</p></article>", ["Ferries", LONG, "See the timetable of the harbour."]),
    "an advert in the middle": (f"<article><h1>Ferries</h1><p>{LONG}</p><div class='ad'><p>Buy two hats for one.</p></div><p>{MORE}</p></article>", ["Ferries", LONG, MORE]),
    "a newsletter form": (f"<article><h1>Ferries</h1><p>{LONG}</p><form><label>E-mail</label><input><button>Subscribe</button></form><p>{MORE}</p></article>", ["Ferries", LONG, MORE]),
    "reader comments": (f"<main><article><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p></article><section class='comments'><p>I was there last year and it rained every day.</p></section></main>", ["Ferries", LONG, MORE]),
    "nested boxes": (f"<div><div class='wrap'><div class='col'><h1>Ferries</h1><div><p>{LONG}</p></div><div><p>{MORE}</p></div></div></div></div><footer>© Harbour Times</footer>", ["Ferries", LONG, MORE]),
    "a table of prices": (f"<article><h1>Prices</h1><p>{LONG}</p><table><tr><th>Adult</th><td>12 euros</td></tr></table><p>{MORE}</p></article>", ["Prices", LONG, "Adult", "12 euros", MORE]),
    "a quotation": (f"<article><h1>Ferries</h1><p>{LONG}</p><blockquote>{MORE}</blockquote></article>", ["Ferries", LONG, MORE]),
    "a sidebar before the article": (f"<aside><h3>Most read</h3><ul><li><a href='/1'>Whales seen off the coast</a></li></ul></aside><main><h1>Ferries</h1><p>{LONG}</p><p>{MORE}</p></main>", ["Ferries", LONG, MORE]),
    "capital tags": (f"<BODY><DIV ID=nav><A HREF=/a>Home</A></DIV><DIV ID=story><H1>Ferries</H1><P>{LONG}<P>{MORE}</DIV></BODY>", ["Ferries", LONG, MORE]),
    "an article about cookies": (f"<article><h1>Baking</h1><p>{LONG}</p><p>A cookie needs butter, sugar and flour, and the dough should rest for an hour before it goes into a hot oven for ten minutes.</p><p>{MORE}</p></article>", ["Baking", LONG, "A cookie needs butter, sugar and flour, and the dough should rest for an hour before it goes into a hot oven for ten minutes.", MORE]),
    "a German notice": (f"<div><p>Wir verwenden Cookies. Datenschutz</p></div><article><h1>Fähren</h1><p>{LONG}</p><p>{MORE}</p></article><p>© Hafenblatt, Impressum</p>", ["Fähren", LONG, MORE]),
}


@pytest.fixture(scope="module")
def labeller():
    return pages.train_labeller(pages.example_pages())


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_is_whole_and_alone(labeller, name):
    html, blocks = LAYOUTS[name]
    assert pages.main_text(html, labeller) == "\n\n".join(blocks)
