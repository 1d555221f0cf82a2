"""Main text of web pages by a style tree of their site.

The DOMs of a host's pages are merged: elements with the same path of tags and classes are
one node. A node matters as far as it differs from page to page, measured by the entropy of
its content and of its presentation (the tags below it). Menus, adverts and footers come from a
small stock and score low; articles score near 1. Branches of low importance are cut from each
page, and the text left is the result.

Markup counts too, as far as it is plain. Where a page declares its article, what is declared
to be beside it (nav, footer, class="ad", ...) goes and the rest of the article stays. A name that
only contains a telling word (class="social-story", id="search-algorithms") declares nothing: the
tree decides about that branch, and it stays if too few pages have it to tell. On pages without
a declared article the tree decides about all branches; one declared to be beside the text
needs a clearly higher importance to stay, and goes if too few pages have it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planalytics.llm.storage import saved

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ROOTS = frozenset(["html", "body"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold text for readers.
SILENT = frozenset("head script style template noscript title textarea select button iframe object svg math canvas audio video".split())
#: Elements that a head may hold; any other one, or text, ends it.
HEAD_TAGS = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: Tags, and words in classes, ids and roles, that declare something other than the article.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer masthead menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget contentinfo complementary search".split()
)
#: Words of names that tell what a page has or lacks, not what the element is: "no-sidebar", "ad-free".
STATE_WORDS = frozenset("no non without with has free".split())
MAIN_TAGS = frozenset(["article", "main"])
#: An article that lies in one of these, or has one of these words, is the page's own only if there is no other.
APART_TAGS = ASIDE_TAGS - {"form"}
COMMENT_WORDS = frozenset(["comment", "comments"])
#: Open elements that the start of another ends.
ENDS = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"]),
}
#: Weight of content against presentation, and of what markup declares to be beside the article: only
#: such a branch whose content differs on nearly every page stays.
CONTENT_WEIGHT = 0.9
ASIDE_WEIGHT = 0.7
#: So many pages' worth of importance is assumed for every node before any is seen: full, or none if declared aside.
PRIOR_PAGES = 8
LEAST_IMPORTANCE = 0.5
PARAGRAPH_SCOPE = frozenset("article aside blockquote body div footer header li main nav section table td th".split())


class Element(NamedTuple):
    """An element of a page: ``up`` is its parent's number, ``aside`` whether markup declares it to be beside the article, ``hint`` whether a name suggests so."""

    tag: str
    path: str
    up: int
    aside: bool
    hint: bool
    in_main: bool


class Node(NamedTuple):
    """A node of a site's style tree: a hash of its path and role. Without further knowledge it is cut if ``aside``."""

    name: int
    aside: bool


def node(path: str, role: str) -> Node:
    return Node(int.from_bytes(hashlib.blake2b(f"{role} {path}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True), role == "aside")


def named(names: str) -> tuple[bool, bool]:
    """Whether one of an element's names declares it to be beside the article, and whether one suggests it.

    All words of a declaring name are telling ones ("ad-banner"), or it is about comments ("comment-list").
    """
    aside = hint = False
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & ASIDE_WORDS and not words & STATE_WORDS:
            hint = True
            aside |= words <= ASIDE_WORDS or bool(words & COMMENT_WORDS)
    return aside, hint


class Page(HTMLParser):
    """Text blocks of a page, each with the nodes that decide about it.

    In the declared article only branches with a suggestive name are such nodes. A block declared to be beside that article has None.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0, False, False, False)]
        self.open: list[tuple[str, int]] = [("", 0)]  # tag, number of the element
        self.articles: list[tuple[int, bool]] = []  # number, whether it is a comment
        self.found: list[tuple[int, str]] = []  # number of the element around a block, text
        self.below: dict[str, list[str]] = {}
        self.paths: dict[Node, str] = {}
        self.text: list[str] = []
        self.silent = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.blocks = self.placed()

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.found.append((next((k for tag, k in reversed(self.open) if tag in BLOCKS), 0), text))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.end_open(frozenset(["head"]), frozenset())
        elif self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.cut(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_block()
            self.end_open(frozenset(["p"]), PARAGRAPH_SCOPE)
            if tag in ENDS:
                self.end_open(ENDS[tag], frozenset("ul ol dl table".split()))
        elif tag == "br":
            self.text.append(" ")
        up = self.open[-1][1]
        above = self.elements[up]
        self.below.setdefault(above.path, []).append(tag)
        if tag in VOID:
            return
        own = dict(attrs)
        names = " ".join(filter(None, (own.get("class"), own.get("id"), own.get("role"))))
        words = set(re.findall(r"[a-z]+", names.lower()))
        main = tag in MAIN_TAGS or (own.get("role") or "").lower() == "main"
        aside, hint = named(names) if names and not main and tag not in ROOTS else (False, False)
        aside |= not main and (tag in ASIDE_TAGS or (tag == "header" and not above.in_main))
        kind = ".".join([tag, *sorted((own.get("class") or "").split())])
        k = len(self.elements)
        self.elements.append(Element(tag, f"{above.path}/{kind}" if tag in BLOCKS else above.path, up, aside, hint, main or above.in_main or ("main" in words and not hint)))
        self.open.append((tag, k))
        if main:
            self.articles.append((k, bool(words & COMMENT_WORDS)))
        self.silent += tag in SILENT

    def end_open(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``scope`` stands between."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self.cut(k)
                return
            if self.open[k][0] in scope:
                return

    def cut(self, k: int) -> None:
        self.silent -= sum(x[0] in SILENT for x in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.cut(k)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.cut(len(self.open) - 1)
        if not self.silent:
            self.text.append(data)


    def around(self, k: int) -> Iterator[int]:
        """Numbers of the elements that hold element ``k``, from the inside."""
        while k := self.elements[k].up:
            yield k

    def placed(self) -> list[tuple[tuple[tuple[str, str], ...] | None, str]]:
        """The blocks with their nodes. What holds the declared article is never beside it."""
        own, others = [], []
        for k, comment in self.articles:
            tags = {self.elements[x].tag for x in self.around(k)}
            if "article" not in tags:
                (others if comment or tags & APART_TAGS else own).append(k)
        articles = set(own or others)
        holders = {x for k in articles for x in self.around(k)}
        roles = [""]
        for k, x in enumerate(self.elements[1:], 1):
            above, thin = roles[x.up], self.elements[x.up].tag not in BLOCKS
            in_article = above in ("main", "hint")
            if k in articles:
                roles.append("main")
            elif (k not in holders and (x.aside or (x.hint and own and not in_article))) or (above == "aside" and thin):
                roles.append("aside")
            elif above.endswith("aside"):
                roles.append("in aside")
            elif in_article:
                roles.append("hint" if x.hint or (above == "hint" and thin) else "main")
            else:
                roles.append("")
        return [(self.deciding(k, roles, bool(own)), text) for k, text in self.found]

    def deciding(self, k: int, roles: list[str], declared: bool) -> tuple[Node, ...] | None:
        """Nodes that decide about a block in element ``k``, from the outside; None if it is cut anyway."""
        in_article = roles[k] in ("main", "hint")
        if declared and roles[k] and not in_article:
            return None
        found = []
        for x in (k, *self.around(k)):
            own = self.elements[x]
            if own.tag in BLOCKS and own.tag not in ROOTS and (roles[x] == "hint" or not in_article):
                found.append(node(own.path, roles[x]))
                self.paths[found[-1]] = own.path
        return tuple(reversed(found))


def host(url: F.Column) -> F.Column:
    """Host of a URL in lower case, without user and port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def nodes(pages: DataFrame) -> DataFrame:
    """Per page and node of its style tree: hashes of the page's text, the node's content and its presentation."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for site, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                page, found = Page(html.as_py() or ""), {}
                whole = hashlib.blake2b("\n".join(text for _, text in page.blocks).encode("utf-8", "replace"), digest_size=8).hexdigest()
                for inside, text in page.blocks:
                    for x in dict.fromkeys(inside or ()):
                        found.setdefault(x, []).append(text)
                rows += [(site, *x, whole, "\n".join(texts), " ".join(page.below.get(page.paths[x], ()))) for x, texts in found.items()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["host", "node", "aside", "page", "content", "style"])

    found = pages.mapInArrow(read, "host string, node long, aside boolean, page string, content string, style string")
    return found.select("host", "node", "aside", "page", F.xxhash64("content").alias("content"), F.xxhash64("style").alias("style"))


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance from 0 to 1 of nodes (host, node, aside), from the entropies over the host's pages.

    Pages of equal text count once, so copies of an article don't make it look like a menu.
    Nodes on fewer than PRIOR_PAGES pages are left out: too little is known, and markup alone decides.
    """
    key = ["host", "node", "aside"]
    seen = nodes(pages).dropDuplicates([*key, "page"]).select(*key, F.expr("stack(2, 'content', content, 'style', style) as (feature, value)"))
    counts = seen.groupBy(*key, "feature", "value").agg(F.count("*").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    spread = counts.groupBy(*key, "feature").agg(F.sum("n").alias("pages"), (entropy / F.log(F.greatest(F.sum("n"), F.lit(2)))).alias("spread"))
    weight = F.when(F.col("feature") == "content", CONTENT_WEIGHT).otherwise(1 - CONTENT_WEIGHT)
    part = spread.groupBy(*key).agg(F.max("pages").alias("pages"), F.sum(weight * F.col("spread")).alias("mixed"))
    assumed = F.when(F.col("aside"), 0).otherwise(PRIOR_PAGES)
    steady = (F.col("pages") * F.col("mixed") + assumed) / (F.col("pages") + PRIOR_PAGES)
    return part.where(F.col("pages") >= PRIOR_PAGES).select(*key, steady.alias("importance"))


def overruled(tree: DataFrame) -> DataFrame:
    """Per host, the nodes whose importance speaks against what markup alone would do: few, as most branches are as they seem."""
    matters = F.col("importance") * F.when(F.col("aside"), ASIDE_WEIGHT).otherwise(1.0) >= LEAST_IMPORTANCE
    return tree.where(matters == F.col("aside")).groupBy("host").agg(F.collect_list("node").alias("overruled"))


def main_text(html: str, overruled: frozenset[int] = frozenset()) -> str:
    """The blocks of a page whose branches all matter, one a line. Without ``overruled`` nodes, markup alone decides."""
    return "\n".join(text for inside, text in Page(html).blocks if inside is not None and all(x.aside == (x.name in overruled) for x in inside))


def extract_text(pages: DataFrame, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    White space within a block is one space; blocks are joined by line feeds. Null or
    empty html gives an empty text; pages without a host share one tree; repeated rows
    give a row each. ``folder`` holds the sites' overruled nodes.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host"))
    sites = saved(overruled(style_tree(pages.select("host", "html"))), f"{folder}/overruled")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", frozenset(own.as_py() or ())) for html, own in zip(batch.column("html"), batch.column("overruled"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = pages.join(sites, "host", "left").select("page_id", "url", "html", "overruled")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
