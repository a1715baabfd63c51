"""Main text of web pages from flat text blocks.

A page is read once into text blocks. Each block is described by its words and
link density, those of its neighbours, and what the markup around it says. A
decision tree, trained on the blocks of a few labelled pages, tells article text
from the rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import in_light_batches

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
# HTML elements that end a drawing which has no end tag.
NOT_DRAWN = ("article|main|section|header|footer|nav|aside|form|div|p|h[1-6]|ul|ol|li|dl|dd|dt|table|tr|td|th|pre|blockquote|"
             "center|hr|br|img|span|b|i|u|em|strong|small|sub|sup|code|body|html|button|select")
# Controls without an end tag hold nothing, or they would swallow the article after them.
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      |<(script|style|title|template|noscript|iframe|textarea)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)
      |<svg(?=[\s/>]){ATTRIBUTES}(?<!/)>(?:[^<]++|<foreignObject(?=[\s/>])(?:[^<]++|<(?!/(?:foreignObject|svg)))*+
                                       |<(?!/svg[\s>]|/?(?:{NOT_DRAWN})[\s/>]))*+(?:</svg\s*>)?
      |<button(?=[\s/>]){ATTRIBUTES}>(?:[^<]++|<(?!/?(?:button|select|article|main)[\s/>]))*+</button\s*>
      |<select(?=[\s/>]){ATTRIBUTES}>(?:[^<]++|<(?!/?(?:button|select|article|main)[\s/>]))*+</select\s*>
      |<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>
      |<[!?/a-z][^>]*>
      |[^<]+|<""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""display\s*:\s*none|(?<![\w-])hidden(?![\w-])""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr svg button select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr svg button select".split())
ARTICLE_TAGS = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER_TAGS = frozenset({"nav", "aside", "footer", "form", "dialog", "menu"})
# Words in class, id and role names that mark parts of a page beside its article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login search sidebar widget menu nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments disqus reply replies respond share sharing social related recommended pagination "
    "complementary contentinfo toolbar".split())
# Words that only say where or what kind of box a part is.
PLACE_NAMES = frozenset("top bottom left right site page main primary secondary area box bar block list section container "
                        "wrapper wrap inner outer".split())
ARTICLE_NAMES = frozenset("article articlebody story post entry content main".split())
HEADER_NAMES = frozenset({"header", "masthead", "topbar"})

# How surely the markup puts a part beside the article. A form may hold the whole page, a wrapper the article.
FORM, WRAPPER, BESIDE = 1, 2, 3

# Pages made up for training. Blocks that begin with § belong to the article.
TRAINING_PAGES = (
    """<header><a href=/>The Harbour Post</a><p>News from the coast since 1921</p></header>
    <nav><ul><li><a href=/a>News</a><li><a href=/b>Weather and tides</a><li><a href=/c>Sport</a></ul></nav>
    <article><h1>§Ferry returns to the island</h1><p>§The ferry that links the island with the mainland sailed again on
    Monday after eleven weeks in the dry dock, to the relief of shops and schools.<p>§Tickets cost as before.<p>§Good.
    <p>§The captain said that the new engine uses a third less fuel and makes far less noise than the old one did.
    <div class=ad>Buy new boots for the winter today and save half of the price on the second pair</div>
    <p>§<a href=/t>Timetable</a></article>
    <section class=comments><p>Anna: I have waited for this for months and I am so glad that it runs again at last</p>
    <p>Me too</p></section><footer>Copyright The Harbour Post. All rights reserved by the publisher and its authors.</footer>""",
    """<div><a href=/>Start</a> <a href=/x>Recipes</a> <a href=/y>Shop</a></div><div><a href=/l>Log in</a></div>
    <div><h2>§A bread that always works</h2><div>§Mix the flour with water and salt, leave it for an hour, then fold it
    from all sides until it is smooth and springs back when you press it.</div><div>§Let it rest over night in a cool
    place, covered with a cloth, and heat the oven well before you bake it.</div><div>§Bake it for forty minutes until the
    crust is dark and the loaf sounds hollow when you knock on it.</div></div>
    <div><a href=/1>Ten soups for cold days</a></div><div><a href=/2>How to keep herbs fresh</a></div><div>Imprint</div>""",
    """<div id=cookie-notice><p>We and our partners store cookies on your device to measure how this page is used and to
    show you adverts. You can change your choice at any time.</p></div><div class=top-menu><a href=/>Home</a></div>
    <main><p>§Rivers carry sand to the sea.</p><p>§Where the current slows down the sand sinks, and over many centuries
    the mouth of the river moves outwards and splits into several arms.</p><p>§Why?</p></main>
    <aside><h3>About the author</h3><p>She has studied rivers on four continents and writes about them every month.</p>
    </aside><form><p>Write to us if you have found a mistake in this text or want to know more</p></form>""",
    """<table><tr><td><a href=/>Index</a><td><a href=/n>Next</a></table><p>§It was late when the train stopped between two
    stations and the lights went out, and for a while nobody in the carriage said a word.</p><p>§Then an old man began to
    sing, softly at first, and one after another the others joined in until the lights came back.</p>
    <p><a href=/n>Next chapter</a> | <a href=/p>Previous chapter</a></p><p>Page 4</p>""",
    """<article><p>§Short.</p><p>§<a href=/r>Report of the council on the new bridge and its cost</a></p></article>
    <footer><p>Registered office and postal address of the company, with the numbers of its register entries</p></footer>""",
    """<div class="page has-sidebar no-comments category-social"><div class=sidebar><p>Our shop sells maps and books about
    these hills and sends them to you within three days of your order</p></div><div><p>§The path climbs through the beech
    wood for an hour before the trees open and the whole valley lies below.</p><p>§Take water with you, since the spring
    at the hut runs dry in August and the next one is two hours away.</p></div></div>""",
    """<div>Welcome to the online shop of the Miller family</div><div>Free delivery from thirty euros</div>
    <div>§How to store apples</div><div>§Apples keep for months if they lie in a dark and cool room, side by side on wood or
    straw and without touching each other.</div><div>§Look through them every week and take out those with brown spots, since
    one bad apple spoils the others around it within days.</div><div>§Never keep them beside potatoes.</div><div>§The gas that
    apples give off makes potatoes sprout, and the potatoes in turn give the apples an earthy taste.</div>
    <div>Copyright 2019 Miller family. All rights reserved.</div>""",
    """<div>Your guide to the old town</div><div><a href=/m>Map</a> <a href=/h>Hotels</a></div><div class=text><p>§The square
    was laid out after the great fire, when the council bought the burnt plots and had them cleared by hand.</p><p>§<a href=/w>Read
    how the town wall was built by two hundred workers from the villages around it</a></p><p>§Since then the market has been held
    here twice a week, with fruit and cheese in the north and tools and cloth in the south.</p></div>
    <div>Last changed on 3 May</div><div>All prices include tax. Errors excepted.</div>""",
    """<form action=/page><div><a href=/>Home</a> <a href=/c>Contact</a></div><div><p>§Bees find their way home by the sun, and
    when clouds hide it they read the pattern of light in a patch of blue sky.</p><p>§On dark days they stay in the hive.</p>
    <p>§A bee that has found a rich meadow dances on the comb to tell the others how far away it is and in which
    direction they must fly.</p></div><div>Powered by Hive Pages</div><div>Copyright the beekeepers of the valley</div></form>""",
    """<div>Hello guest, nice to see you here again</div><div>§The lake froze early that year, and by the first week of December
    the ice carried a horse and a loaded sledge.</div><div>§We crossed it at night.</div><div>§Halfway over, the ice began to
    groan under us, and my father told me to lie flat and to spread my arms as wide as I could.</div><div>§<a href=/p>The picture
    shows the lake on the morning after we had crossed it</a></div><div>§In the morning we saw the long crack that had opened
    behind the sledge, already filled with black water.</div><div><a href=/2>More stories</a></div><div>Terms of use and privacy</div>""",
    """<div>Today in our newsroom: twelve editors at work</div><div><h1>§Council agrees on the new tram line</h1></div><div>§The
    council voted on Tuesday for the tram line to the hospital, which will cost ninety million and open in six years.</div>
    <div>§Two members abstained.</div><div>§The first rails are to be laid next spring between the station and the river, where the
    road has to be closed for several months.</div><div>Published by the Evening Paper Company, all rights reserved</div>
    <div><a href=/i>Imprint</a></div>""",
    """<h1>§The night train</h1><p>§It left an hour late, with half of its lights broken and a dining car that had run out of
    everything but tea and dry cake.</p><p>§Nobody spoke.</p><p>§At the border two men came in and looked at our papers for a long
    time, and one of them held my passport up to the lamp.</p><p>§Why?</p><p>§I have never found out, for he gave it back with a
    smile, wished me a good journey and went on to the next compartment.</p><h2>§The morning</h2><p>§When I woke up the sea was there,
    grey and flat, and the train ran so close to it that the spray reached the windows.</p><p>§We had arrived.</p>""",
    """<div>About our kitchen</div><h2>§Onion soup</h2><div>§Slice the onions thinly and fry them in butter over a low flame until they
    are soft and brown.</div><h3>§To serve</h3><div>§Toast the bread, rub it with garlic and lay it into the bowls before you pour the
    soup.</div><div>Call us from nine to five</div>""",
    """<div>The garden club</div><h1>§Roses</h1><div>§Cut them back in March, when the frost is over but before the new leaves
    open.</div><h2>§Tulips in pots</h2><div>§They need a cold winter, so leave the pots outside and only shield them from rain.</div>
    <div>Members get ten percent off</div>""",
    """<ul><li>§Salt</li><li>§Two lemons</li><li>§Fresh bread</li></ul>""",
    """<p>§Hello and thanks for the fish.</p>""", """<p>§Soon.</p>""", """<div>§This page has moved to another address</div>""",
    """<article>§Closed.</article><div>We use your data to choose adverts for you and share them with our partners abroad</div>""",
    """<div>Read the news of the whole region every morning</div><article><p>§No.</p><p>§<a href=/s>See the list of all winners</a></p>
    <p>§Ok</p></article><div><a href=/z>More news from the region</a></div>""",
    """<main><h2>§Notes</h2><p>§Two eggs</p><p>§Milk</p><p>§<a href=/b>Bread</a></p></main><p>Share this list with your friends</p>""",
    """<article><h1>§Fog</h1><p>§<a href=/f>Flights</a></p><p>§All flights are late by up to three hours today because of thick fog
    over the southern runway.</p><p>§Buses run.</p><p class=ad>New tyres</p><p>§Trains too</p></article><p>Weather data by the public
    weather service, without any warranty for their being right or complete at any time</p>""",
)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    beside: int  # how surely the markup puts it beside the article
    article: bool  # the markup says that it is
    heading: bool


def _names_other(name: str) -> bool:
    """Whether a whole name says so: 'top-menu' does, 'has-menu' and 'no-comments' don't."""
    parts = set(re.split(r"[^a-z]+", name)) - {""} - PLACE_NAMES
    return bool(parts) and parts <= OTHER_NAMES


def _kind(tag: str, attributes: str, in_article: bool, after_article: bool) -> tuple[int, bool]:
    """How surely an element stands beside the article (0: it doesn't), and whether it opens the article."""
    names: set[str] = set()
    other = False
    if attributes and tag not in ("html", "body"):
        for found in NAMES.findall(attributes):
            whole = "".join(found).lower()
            names.update(re.split(r"[^a-z]+", whole))
            other = other or any(map(_names_other, whole.split()))
    article = tag in ARTICLE_TAGS or bool(names & ARTICLE_NAMES)
    beside = tag in OTHER_TAGS or tag not in ARTICLE_TAGS and other
    beside |= not in_article and (tag == "header" or bool(names & HEADER_NAMES))
    hidden = bool(attributes and HIDDEN.search(re.sub(r'"[^"]*hidden[^"]*"', "", attributes)))
    # Articles in side columns, and in comments or teasers after the article, are not the page's own.
    if hidden or beside and (after_article or tag in OTHER_TAGS and tag != "form"):
        return BESIDE, article
    if tag == "form" and not other:
        return FORM, article
    return WRAPPER if beside else 0, article


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space made single."""
    found: list[Block] = []
    words_in: Counter[int] = Counter()
    open_tags: list[tuple[str, int, bool]] = []
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    links = 0
    beside, article, after_article = 0, False, False

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            within = len(unescape(" ".join(linked)).split())
            found.append(Block(text, words, min(1.0, within / words), beside, article,
                               bool(open_tags) and open_tags[-1][0] in HEADINGS))
            words_in[beside] += words
        parts.clear()
        linked.clear()

    for token in TOKEN.finditer(html):
        tag = token[3]
        if tag is None:
            text = token[0]
            if token[1] is None and (text == "<" or text[0] != "<"):
                parts.append(text)
                if links:
                    linked.append(text)
            elif token[1] and token[1].lower() == "title":
                flush()
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token[2] else 1
        if tag in INLINE and not token[4]:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if token[2]:
            if not open_names[tag]:
                continue
            at = len(open_tags) - 1
            while open_tags[at][0] != tag:
                at -= 1
            if tag in INLINE and (open_tags[at][1], open_tags[at][2]) != (beside, article):
                flush()
            _, beside, article = open_tags[at]
            open_names.subtract(name for name, _, _ in open_tags[at:])
            del open_tags[at:]
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
                _, beside, article = open_tags.pop()
                open_names[tag] -= 1
            now_beside, now_article = _kind(tag, token[4], article, after_article)
            if tag in INLINE and now_beside and not beside:
                flush()
            open_tags.append((tag, beside, article))
            open_names[tag] += 1
            if tag in ARTICLE_TAGS and beside < BESIDE:
                beside = 0
            beside, article = max(beside, now_beside), article or now_article
            after_article = after_article or tag == "article" and not beside
    flush()
    # A form around most of the text is the page itself, unless the markup shows an article elsewhere.
    least = FORM if words_in[FORM] > words_in[0] and not any(b.article and not b.beside for b in found) else 0
    return [b._replace(beside=max(b.beside - least, 0)) for b in found]


def features(page: list[Block]) -> list[tuple[float, ...]]:
    """Words and link density of each block, the one before and the one after, and what the markup says of it."""
    sides = [(0, 0.0), *[(b.words, b.link_density) for b in page], (0, 0.0)]
    return [(*sides[i + 1], *sides[i], *sides[i + 2], b.heading, b.beside > 0, b.article) for i, b in enumerate(page)]


def grow(rows: list[tuple[float, ...]], labels: list[bool], least: int = 4) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or an answer. Each answer rests on ``least`` rows."""
    best = None
    for feature in reversed(range(len(rows[0]) if len(set(labels)) > 1 else 0)):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            cut, impurity = (low + high) / 2, 0.0
            parts = [[y for r, y in zip(rows, labels) if (r[feature] <= cut) == side] for side in (True, False)]
            if min(map(len, parts)) < least:
                continue
            for part in parts:
                impurity += 2 * sum(part) * (len(part) - sum(part)) / len(part)
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, cut
    if best is None:
        return 2 * sum(labels) >= len(labels)
    _, feature, cut = best
    below = [r[feature] <= cut for r in rows]
    return (feature, cut, *[grow([r for r, b in zip(rows, below) if b == side], [y for y, b in zip(labels, below) if b == side], least)
                            for side in (True, False)])


@cache
def article_tree() -> tuple | bool:
    """The tree for the training pages. They count several times, with longer and longer paragraphs, so that
    it doesn't learn their lengths; and each article block counts as a page of its own."""
    rows, labels = [], []
    for html in TRAINING_PAGES:
        page = blocks(html)
        own = [b.text.startswith("§") for b in page]
        for times in (1, 2, 4, 16):
            rows += features([b._replace(words=b.words * times) if mine and b.words > 12 else b for b, mine in zip(page, own)])
            labels += own
        for block, mine in zip(page, own):
            if mine:
                rows += features([block])
                labels.append(True)
    return grow(rows, labels)


def main_text(html: str | None) -> str:
    """The article's blocks joined by single spaces; empty for null, empty and text-free pages."""
    page = blocks(html or "")
    kept = []
    for block, row in zip(page, features(page)):
        node = article_tree()
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return " ".join(kept)


def extract(html: Column) -> Column:
    """Main text of each page, at any length; empty for null and empty pages. Repeated rows give equal texts."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return of(html)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = in_light_batches(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
