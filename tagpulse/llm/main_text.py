"""Extract the main text of web pages by removing what a site's template repeats.

1. Every block element of a page (a subtree of its markup) is hashed, and Spark counts
   the hashes per host.
2. A subtree that recurs around many different articles of a host belongs to the template and
   is deleted from each page.  Inside the article, it must recur around a good share of them.
3. The rest of the page loses the elements whose tag or name says that they are no
   article (menus, forms, adverts, comments), which also covers hosts with few pages.

Paragraphs and headings are never template: a site may quote one passage often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagpulse.llm.stored import stored

# Different articles around which a subtree must recur on a host to be template.
TEMPLATE_PAGES = 10

# Share of the host's different articles that it also takes inside them: what fewer have in common may be content.
TEMPLATE_SHARE = 0.1

# Elements that start a block of text; all other tags stand inside one.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr summary".split())
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table thead "
                       "tbody tfoot figure details fieldset address menu dialog center title".split())
SPACES = frozenset("br td th hr img option".split())
MAIN = frozenset(["article", "main"])
# An open element that ends where one of these starts inside the same parent.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

NO_ARTICLE_TAGS = frozenset("head title nav footer aside form menu dialog".split())
NO_ARTICLE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|replies|share|sidebar|social|sponsor(ed)?|subscribe|widget)"
    r"(?![a-z])", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|textarea|select|button|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.I | re.S)


class Page:
    """A page's block elements and texts, read leniently: end tags may be missing or stray."""

    def __init__(self, html: str):
        # Per element: tag, attributes, parent and where its markup starts and ends.
        self.tags, self.attributes, self.parents = ["page"], [""], [-1]
        self.starts, self.ends = [0], [len(html)]
        self.blocks: list[tuple[int, list[str]]] = []
        open_, at, fresh = [0], 0, True

        def add(text: str) -> None:
            nonlocal fresh
            if fresh:
                self.blocks.append((open_[-1], []))
                fresh = False
            self.blocks[-1][1].append(text)

        def close(depth: int, end: int) -> None:
            for element in open_[depth:]:
                self.ends[element] = end
            del open_[depth:]

        for token in TOKEN.finditer(html):
            if token.start() > at:
                text = html[at:token.start()]
                add(unescape(text) if "&" in text else text)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag in SPACES:
                add(" ")
            if tag not in TEXT_BLOCKS and tag not in CONTAINERS:
                continue
            fresh = True
            if token["close"]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tags[open_[depth]] == tag:
                        close(depth, at)
                        break
                continue
            top = self.tags[open_[-1]]
            if top[0] in "ph" and top in TEXT_BLOCKS and top != "pre" or tag in ENDED_BY.get(top, ()):
                close(len(open_) - 1, token.start())
            self.tags.append(tag)
            self.attributes.append(token["attributes"])
            self.parents.append(open_[-1])
            self.starts.append(token.start())
            self.ends.append(len(html))
            open_.append(len(self.tags) - 1)
        if at < len(html):
            add(unescape(html[at:]))

    def within_main(self) -> list[bool]:
        inside = [False]
        for tag, parent in zip(self.tags[1:], self.parents[1:]):
            inside.append(inside[parent] or tag in MAIN)
        return inside

    def within_article(self) -> list[bool]:
        """Whether each element belongs to the article; on a page that marks none, that is the container with most text."""
        if any(tag in MAIN for tag in self.tags):
            return self.within_main()
        sizes = [0] * len(self.tags)
        for element, parts in self.blocks:
            while element > 0 and self.tags[element] not in CONTAINERS:
                element = self.parents[element]
            sizes[element] += sum(len(part.strip()) for part in parts)
        article, inside = sizes.index(max(sizes)), [False]
        for i in range(1, len(self.tags)):
            inside.append(i == article or inside[self.parents[i]])
        return inside

    def article_holders(self) -> set[int]:
        """Elements whose names do not make them side elements: articles, and what surrounds the page's main one.

        That is the first or the longest.  Articles inside an article are comments or the like, as HTML defines them.
        """
        articles = [i for i, tag in enumerate(self.tags) if tag == "article"]
        surrounded = [i for i, tag in enumerate(self.tags) if tag == "main"] + articles[:1]
        if articles:
            surrounded.append(max(articles, key=lambda i: self.ends[i] - self.starts[i]))
        holders = set()
        for element in surrounded:
            while element > 0:
                holders.add(element)
                element = self.parents[element]
        end = 0
        for i in articles:
            if self.starts[i] >= end:
                holders.add(i)
                end = self.ends[i]
        return holders

    def text(self, template: set[int]) -> str:
        """The blocks of the article, or of the whole page if it marks none, without template and side elements."""
        inside, holders = self.within_main(), self.article_holders()
        dropped = [False]
        for i in range(1, len(self.tags)):
            tag, names = self.tags[i], " ".join(NAMES.findall(self.attributes[i]))
            dropped.append(dropped[self.parents[i]] or i in template or tag in NO_ARTICLE_TAGS
                           or tag == "header" and not inside[i]
                           or tag not in ("html", "body") and i not in holders and bool(NO_ARTICLE_NAMES.search(names)))
        marked = any(here and not gone for here, gone in zip(inside, dropped))
        lines = (" ".join("".join(parts).split()) for element, parts in self.blocks
                 if not dropped[element] and (inside[element] or not marked))
        return "\n".join(filter(None, lines))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's containers with a hash of their host and markup, and one of the article that they surround.

    The page itself is element 0, with its host's hash in place of the markup's: it recurs around all articles.
    """
    for batch in batches:
        rows, places, hashes, articles, sites, within = [], [], [], [], [], []
        for row, (html, host) in enumerate(zip(batch["html"].to_pylist(), batch["host"].to_pylist())):
            page, site = Page(html), xxh3_64_intdigest(host)
            source = [html[a:b] for a, b in zip(page.starts, page.ends)]
            article = xxh3_64_intdigest(next((s for s, tag in zip(source, page.tags) if tag in MAIN), html))
            inside = page.within_article()
            for i, tag in enumerate(page.tags):
                if i == 0 or tag in CONTAINERS and tag not in ("html", "head", "body", *MAIN):
                    rows.append(row)
                    places.append(i)
                    hashes.append((xxh3_64_intdigest(source[i], site) if i else site) - 2**63)
                    articles.append(article - 2**63)
                    sites.append(site - 2**63)
                    within.append(inside[i])
        yield pa.RecordBatch.from_arrays(
            [batch["page"].take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
             pa.array(hashes, pa.int64()), pa.array(articles, pa.int64()), pa.array(sites, pa.int64()),
             pa.array(within, pa.bool_())], ["page", "element", "subtree", "article", "site", "inside"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html).text(set(template or ()))
                 for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    """The address's host in lower case; empty for a null or unusual address."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html", template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """Columns page_id, url and text for every row.

    Inside a block white space becomes one space; blocks follow in page order, one a line.  A null,
    empty or textless page gives an empty text, and repeated rows repeated results.  Pages
    without an address count as one host.

    Counting moves one narrow row per element.  A menu on a third of all pages is first counted
    within each task.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.xxhash64(F.col(id_col), html).alias("page"))
    subtrees = stored(rows.select("page", host_of(F.col("url")).alias("host"), "html").mapInArrow(
        _subtrees, "page long, element int, subtree long, article long, site long, inside boolean"), "subtrees")
    recurring = stored(subtrees.groupBy("site", "subtree").agg(F.countDistinct("article").alias("n"))
                       .where(F.col("n") >= template_pages), "recurring")
    hosts = recurring.where("subtree = site").select("site", F.col("n").alias("articles"))
    template = recurring.where("subtree <> site").join(hosts, "site").select(
        "subtree", (F.col("n") >= template_share * F.col("articles")).alias("common"))
    found = stored(subtrees.select("page", "element", "subtree", "inside").join(template, "subtree")
                   .where("common or not inside")
                   .groupBy("page").agg(F.collect_set("element").alias("template")), "found")
    return (rows.join(found, "page", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_texts, f"page_id {id_type}, url string, text string"))
