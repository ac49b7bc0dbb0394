"""Main text of web pages.

A page is cut into flat text blocks. For each block the number of words and
the share of them in links, the same of its neighbours, and the kind of
element it stands in go into a decision tree, which is trained on the labelled
blocks of a few small pages below.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read

#: Made-up pages that teach the tree. The first character of each block is its
#: label: + for main text, - for all else.
LABELLED_PAGES = (
    """<nav><ul><li><a href="/">-Home</a></li><li><a href="/a">-About this site</a></li></ul></nav>
    <div class="ad">-Buy one and get one free at our shop this week only.</div>
    <article><h1>+Rain returns to the valley</h1><p>+After a dry month the first showers reached the farms on
    Monday, and the rivers rose by a hand.</p><p>+Yes.</p><p>+Farmers said that the <a href="/r">rain</a> came in time
    for the second sowing of the year.</p></article><footer>-Copyright of the valley paper. <a href="/t">Terms</a></footer>""",
    """<header><a href="/">-Daily news</a></header><main><h2>+Council votes</h2><p>+The council voted on the new
    bridge late at night, after nine hours of talks.</p><ul><li>+For: seven.</li><li>+Against: two.</li></ul>
    <p><a href="/minutes">+Read the minutes</a></p></main><aside><h3>-Most read</h3><p>-The ten best walks near the
    town, as chosen by our readers over the last summer.</p></aside>""",
    """<div><a href="/1">-News</a> <a href="/2">Sport</a> <a href="/3">Weather</a></div><div>+The museum opened its
    doors again last week with a show about the sea, its sailors and the maps that they drew by hand.</div>
    <div>+Tickets cost five coins, and children enter for free on every first Sunday of the month.</div>
    <div><a href="/x">-More about museums</a></div><div>-All rights reserved</div>""",
    """<article><p>+A short note.</p><p>+It holds two lines.</p><section class="comments"><p>-I read this with my
    morning coffee, and I must say that I don't agree with a single word of what is written here.</p><p>-Nice!</p>
    </section></article><form><label>-Your mail</label><p>-Sign up for our weekly letter and never miss a story again.</p></form>""",
    """<div class="cookie-notice"><p>-We use cookies to make this site work and to learn how our readers use it.
    You can change this at any time.</p></div><article><div>+One</div><div>+Two</div><p>+The third paragraph is the
    longest one of this text, though not by much.</p><p><a href="/s">+Source</a></p></article>""",
    """<table><tr><td><a href="/1">-Archive</a></td><td><a href="/2">-Contact</a></td></tr></table><p>+Bread needs
    flour, water, salt and time, and the last of them matters most if you want a crust.</p><p>+Knead the dough for ten
    minutes, let it rest for a night, and bake it in a hot oven until it sounds hollow.</p><p>-Page 1 of 3</p>""",
    """<p><a href="/">-All posts</a></p><p>+We left the harbour before dawn, with the wind from the west and a full
    load of salt.</p><p>+No moon.</p><p>+By noon the coast was gone, and the captain let us sleep in turns below the
    deck.</p><p>+Then, rain.</p><p>+It fell for two days and two nights, until every rope and every coat was wet.</p>
    <p>+We sang.</p><p>+On the third day a bird sat on the mast, and we knew that there was land ahead.</p>
    <p>-Next</p><p>-Back to top</p>""",
    """<p>-Print</p><article><h1>+Notes</h1><p>+First.</p><p>+Then two.</p><p>+A line that is a little longer than the
    others around it.</p><p>+Why?</p><p>+Because.</p><p>+The end.</p></article><p>-Top</p><p>-Next</p>""",
    """<article><p>+Stop.</p><p>+The bell rang twice, and nobody in the whole street dared to open a door.</p><p>+Go.</p>
    <p>+Ha!</p><p>+It was the wind.</p></article><div>-Send</div><div>-Older</div>""",
    """<main><p>+So.</p><p>+Now.</p><p>+Here <a href="/m">map</a></p><p>+Done.</p></main><p>-Menu</p>""",
    """<div><a href="/1">-Storm warning for the whole coast until the end of the week, say the harbour masters of three towns</a></div>
    <div><a href="/2">-Why the old mill will open its doors to visitors again in spring, after twenty years of repairs</a></div>
    <div><a href="/3">-Readers tell us about the best bread that they have ever eaten, and where to find it today</a></div>
    <div>+The first snow of the year fell on the pass last night, and the road to the north was shut for six hours.</div>
    <div>+Two buses had to wait at the inn, where the cook made soup for <a href="/p">all of the passengers</a> until the plough came.</div>
    <div><a href="/4">-More snow is on its way from the west, and this time it may stay for longer than a single night</a></div>
    <div><a href="/5">-Ten things to keep in your car when you drive over the mountains in the coldest months of winter</a></div>""",
    """<main><h1>+A new clock</h1><p>+The tower has a new clock, which was built by the pupils of the town's own school.</p><p>+It runs.</p>
    <ul><li><a href="/1">-The last bell founder of the valley looks back on forty years of work at the furnace</a></li>
    <li><a href="/2">-School wins a prize</a></li><li><a href="/3">-Who was the builder of the tower, and why did he leave before it was done?</a></li>
    <li><a href="/4">-Five short walks</a></li></ul></main>""",
    """<article><h1>+Salt</h1><p>+Salt was once worth more than silver in the hills, and whole towns lived from it.</p>
    <p><a href="/m">+See the map</a></p><p>+The mines closed long ago.</p><div><a href="/1">-Silver</a></div><div><a href="/2">-Copper in the hills</a></div>
    <div><a href="/3">-The men who carried the salt over the pass, in their own words</a></div></article>""",
    """<article><h1>+Wool</h1><p>+The price of wool rose again this month, for the third time since the summer.</p>
    <p><a href="/r">+Read the whole report of the guild on wool, its makers and its buyers</a></p><p>+Weavers are worried.</p></article>""",
    """<p>+The ferry is back in service after a month in the dock, with a new engine and a fresh coat of paint.</p>
    <p>+It leaves every hour from the old pier, and the last one of the day waits for the train.</p>""",
    """<main><p>+Plant the beans in a row, one hand apart.</p><p><a href="/b">+A longer list of beans that grow well in cold and wet soil</a></p>
    <p>+Water them in the evening, and never at noon.</p><p>+Wait.</p></main>""",
    """<article><p>+The choir sings on Sunday.</p><p>+Come early.</p></article>""",
)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
HIDDEN = frozenset("""button canvas datalist head iframe math noembed noframes noscript object script select style svg
    template textarea title""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDES = frozenset("aside dialog footer header menu nav search".split())
#: Parts of class, id and role that name what isn't main text.
ASIDE_NAME = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|
    copyright|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pager|
    pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|side-bar|signup|social|sponsor\w*|subscribe|
    toolbar|widget)(?![a-z])""", re.X | re.I)
#: Names of what holds the main text together with something else, such as has-sidebar and content-sidebar-wrap.
AROUND_BOTH = re.compile(r"(^|-)(has|no|with|without)-|^(content|main|page|site)-.*-(container|inner|layout|wrap|wrapper)$", re.I)
#: Parts of class, id, role and itemprop that name main text.
MAIN_NAME = re.compile(r"(?<![a-z])(articlebody|(article|post|entry|story|main|page)?[-_]?(content|body|text)|post|entry|story|main)(?![a-z])", re.I)
#: A new one of these ends an open one of the same group.
CLOSES = {"p": BLOCKS, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"},
          "dd": {"dt", "dd"}, "option": {"option"}, "head": BLOCKS}

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "beside", "main")
BLOCK_TYPE = "array<struct<text string, features array<double>>>"


def names_aside(names: str) -> bool:
    return any(ASIDE_NAME.search(name) and not AROUND_BOTH.search(name) for name in names.replace("_", "-").split())


class Element(NamedTuple):
    """An open element and what it inherits: whether it is hidden, beside the main text,
    inside it or in a link, and the number of its form."""
    name: str = ""
    hidden: bool = False
    beside: bool = False
    main: bool = False
    link: bool = False
    form: int = 0


class Block(NamedTuple):
    text: str
    words: int
    links: float
    beside: bool
    main: bool
    form: int


class Flattener(HTMLParser):
    """Collects the flat text blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked: list[str] = []
        self.open = [Element()]
        self.forms = 0

    def end_block(self) -> None:
        if words := "".join(self.text).split():
            at, linked = self.open[-1], len("".join(self.linked).split())
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), at.beside, at.main, at.form))
        self.text, self.linked = [], []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.handle_data("\n")
        while tag in CLOSES.get(self.open[-1].name, ()):
            self.open.pop()
        if tag in VOID:
            return
        around = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        shut = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        top = tag in ("html", "body", "main", "article")
        self.forms += tag == "form"
        self.open.append(Element(
            tag, around.hidden or shut or tag in HIDDEN,
            tag != "main" and (around.beside or tag in ASIDES or not top and names_aside(named)),
            around.main or tag in ("article", "main") or bool(named and tag != "body" and MAIN_NAME.search(named)),
            around.link or tag == "a", self.forms if tag == "form" else around.form))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)
            if self.open[-1].link:
                self.linked.append(data + " ")


def flat_blocks(html: str | None) -> list[tuple[str, list[float]]]:
    """The text blocks of a page in order, with their ``FEATURES``.

    A form is beside the main text, unless it holds most of the page's words: some sites put the whole page into one.
    """
    parser = Flattener()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, in_form = parser.blocks, Counter()
    for b in blocks:
        in_form[b.form] += b.words
    sizes = [(0.0, 0.0), *((float(b.words), b.links) for b in blocks), (0.0, 0.0)]
    beside = lambda b: b.beside or b.form > 0 and 2 * in_form[b.form] <= in_form.total()
    return [(b.text, [*sizes[i], *sizes[i - 1], *sizes[i + 1], float(beside(b)), float(b.main)]) for i, b in enumerate(blocks, 1)]


def train_tree(spark: SparkSession, pages: tuple[str, ...] = LABELLED_PAGES):
    """A decision tree over the labelled blocks of ``pages``."""
    rows = [(float(text[0] == "+"), Vectors.dense(features)) for html in pages for text, features in flat_blocks(html)]
    tree = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=2, seed=1)
    return tree.fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))


def is_main_text(model, features: Column) -> Column:
    """The tree's decisions as one expression over a block's features."""
    def decide(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        return (F.when(features[split.featureIndex()] <= split.threshold(), decide(node.leftChild()))
                .otherwise(decide(node.rightChild())))
    return decide(model._java_obj.rootNode())


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with its main text, ``text``, and ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. Null, empty and
    textless pages have an empty text. Broken markup is read as browsers do,
    as far as open elements go. Columns of the new names are replaced.
    """
    blocks = F.pandas_udf(lambda html: pd.Series([
        [{"text": text, "features": features} for text, features in flat_blocks(page)] for page in html]), BLOCK_TYPE)
    model = train_tree(pages.sparkSession)
    kept = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    main = F.filter("blocks_", lambda b: is_main_text(model, b["features"]))
    return (pages.select(*kept, blocks("html").alias("blocks_"))
            .select(*kept, F.array_join(F.transform(main, lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
