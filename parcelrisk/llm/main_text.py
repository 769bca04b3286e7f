"""Main text of web pages, by deducing the template that a host's pages share.

Tokens of a page are its tags and its texts.  Tokens with the same occurrence vector over a
host's pages form an equivalence class; classes found on most pages are the host's template.  A
region whose text is template text is boilerplate, as is one named for a menu, footer, advert and
the like; what remains in the slots is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.session import materialize

LEAST_PAGES = 3
LEAST_CLASS = 2
TEMPLATE_SHARE = 0.8
BROADCAST_TOKENS = 4_000_000
HOST_PARTS = 64

# A tag ends at the next "<" at the latest, quoted values apart, so broken markup is passed over once.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg(?![^<>]*/>))(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)(" + _ATTRIBUTES + r")>"
    r"|</?[a-zA-Z][^<>]*+>?"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|([^<]+|<)", re.DOTALL | re.IGNORECASE)
NAME = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"\shidden(?:\s|=|/|$)", re.IGNORECASE)
UNSEEN = re.compile(r"\sstyle\s*=\s*(?:\"[^\"]*|'[^']*)display\s*:\s*none", re.IGNORECASE)

# Elements that never hold article text, and those that only do inside an article.
APART = frozenset("nav aside form footer head title button select dialog menu object canvas audio video".split())
OUTER = frozenset(["header"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp
                      small span strike strong sub sup time tt u var wbr""".split())
# Words in an element's class, id or role that tell what its region is for.
BOILERPLATE = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    commentlist complementary consent contentinfo cookie cookies disqus footer form gdpr masthead menu modal nav navbar
    navigation newsletter notice notices pagination pager popup promo promotion related respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
# Names of articles that point to other pages; they count only on pages without another article.
TEASER = frozenset("card excerpt preview promo promoted recommended related summary teaser".split())
ARTICLE = frozenset(["articlebody", "article-body", "post-content", "entry-content", "article-content"])
_WORDS = re.compile(r"[a-z]+")


class Region:
    """An open element: its texts, and how much of them the template explains."""

    __slots__ = ("tag", "kind", "texts", "size", "template")

    def __init__(self, tag: str, kind: str):
        self.tag, self.kind = tag, kind
        self.texts: list[str] = []
        self.size = self.template = 0


def names_boilerplate(name: str) -> bool:
    """Whether the whole class or id says so: ``nav-menu`` does, ``has-sidebar`` does not."""
    words = _WORDS.findall(name)
    return bool(words) and BOILERPLATE.issuperset(words)


def is_hidden(attributes: str) -> bool:
    """Whether the element has the attribute ``hidden`` or a style that hides it; class names do not count."""
    return bool("hidden" in attributes.lower() and HIDDEN.search(QUOTED.sub("", attributes)) or UNSEEN.search(attributes))


def kind_of(tag: str, attributes: str, inside_article: bool, inside: bool, forms: bool = False) -> str:
    """``apart`` for boilerplate, ``article``, ``teaser``, ``main`` or plain ``region``.

    ``inside`` tells whether the element lies in an article or in boilerplate, ``forms`` whether
    forms may hold the article.
    """
    if tag == "form" and forms:
        return "region"
    if tag in APART or tag in OUTER and not inside_article:
        return "apart"
    names = " ".join(a or b or c for a, b, c in NAME.findall(attributes)).lower() if attributes else ""
    # An article or main element is judged by its names only inside another region, as comments are.
    named = tag not in ("article", "main") or inside
    if tag not in ("body", "html") and (named and any(map(names_boilerplate, names.split()))
                                        or attributes and is_hidden(attributes)):
        return "apart"
    if tag == "article" and not inside and not TEASER.isdisjoint(names.split()):
        return "teaser"
    if tag == "article" or not ARTICLE.isdisjoint(names.split()):
        return "article"
    return "main" if tag == "main" or "main" in names.split() else "region"


def text_token(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def page_tokens(html: str) -> Counter:
    """How often each token stands on the page: opening tags with their names, and texts."""
    found: Counter = Counter()
    for match in TOKEN.finditer(html):
        tag, text = match[3], match[5]
        if text and (text := " ".join(unescape(text).split())):
            found[text_token(text)] += 1
        elif tag and not match[2]:
            names = "|".join(a or b or c for a, b, c in NAME.findall(match[4]))
            found[text_token(f"<{tag.lower()} {names}>")] += 1
    return found


def main_text(html: str | None, template: frozenset | set = frozenset(), forms: bool = False) -> str:
    """Article text of a page; ``template`` holds the tokens of the texts its host repeats.

    White space inside a block becomes one space and blocks are joined by one space.  If the page
    marks no article, its main part counts, else its whole body.  A page that has all of its text in
    a form is read again with its ``forms``.  The time grows with the page's length, however broken.
    """
    open_regions = [Region("", "region")]
    articles: list[str] = []
    teasers: list[str] = []
    mains: list[str] = []
    open_tags: Counter = Counter()
    apart = within = 0
    run: list[str] = []

    def end_block() -> None:
        if run:
            text = " ".join("".join(run).split())
            if text:
                top = open_regions[-1]
                size = known = 0
                if template:
                    parts = [part for piece in run if (part := " ".join(piece.split()))]
                    size = sum(map(len, parts))
                    known = sum(len(part) for part in parts if text_token(part) in template)
                    top.size += size
                    top.template += known
                # An article may repeat a sentence of others; elsewhere a repeated block is template.
                if within or not size or known < TEMPLATE_SHARE * size:
                    top.texts.append(text)
            run.clear()

    def close() -> None:
        nonlocal apart, within
        end_block()
        region = open_regions.pop()
        open_tags[region.tag] -= 1
        if region.kind == "apart":
            apart -= 1
            return
        if region.kind in ("article", "teaser"):
            within -= 1
        plain = region.kind == "region" and region.tag in ("div", "section", "ul", "ol", "table", "dl")
        if plain and region.size and region.template >= TEMPLATE_SHARE * region.size:
            return
        if region.kind == "article" and not within:
            articles.extend(region.texts)
        elif region.kind == "teaser":
            teasers.extend(region.texts)
        elif region.kind == "main":
            mains.extend(region.texts)
        outer = open_regions[-1]
        if outer.texts:
            outer.texts.extend(region.texts)
        else:
            # Taken over whole, so that texts deep inside cost nothing per level.
            outer.texts = region.texts
        outer.size += region.size
        outer.template += region.template

    for match in TOKEN.finditer(html or ""):
        text, tag = match[5], match[3]
        if text:
            if not apart:
                run.append(unescape(text) if "&" in text else text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            run.append(" ")
        elif match[2]:
            if open_tags[tag]:
                while open_regions[-1].tag != tag:
                    close()
                close()
        elif tag in INLINE and not match[4]:
            continue
        else:
            kind = kind_of(tag, match[4], within > 0, within + apart > 0, forms)
            if tag in INLINE and kind != "apart":
                continue
            if apart and tag in ("article", "main") and kind != "apart":
                # An unclosed menu or the like ends where the article begins.
                while apart:
                    close()
            end_block()
            if tag in ("p", "li") and open_regions[-1].tag == tag:
                close()
            if match[4].endswith("/"):
                continue
            open_regions.append(Region(tag, kind))
            open_tags[tag] += 1
            apart += kind == "apart"
            within += kind in ("article", "teaser")
    while len(open_regions) > 1:
        close()
    end_block()
    found = " ".join(articles or mains or teasers or open_regions[0].texts)
    return found if found or forms or "<form" not in (html or "").lower() else main_text(html, template, forms=True)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of each host's valid equivalence classes.

    An occurrence vector is kept as a sum of hashes of page and count, so it is built up in partial
    sums wherever the pages are.  A class is valid if it has at least ``LEAST_CLASS`` tokens and
    stands on at least ``LEAST_PAGES`` different pages and half of the host's.  Equal pages count
    once.  A host's template is no longer than two of its pages.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, tokens, pages_, counts = [], [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found = page_tokens(html)
                page = xxhash.xxh3_64_intdigest(html.encode("utf-8", "replace")) >> 1
                # Token 0 stands once on every page and so counts them.
                hosts += [host] * (len(found) + 1)
                tokens += [0, *found]
                pages_ += [page] * (len(found) + 1)
                counts += [1, *found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(np.array(tokens, np.int64)),
                 pa.array(np.array(pages_, np.int64)), pa.array(np.array(counts, np.int64))],
                ["host", "token", "page", "n"])

    found = pages.where("html IS NOT NULL AND host IS NOT NULL").select("host", "html").mapInArrow(
        run, "host string, token long, page long, n long").distinct()
    vectors = found.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"))
    totals = vectors.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    common = vectors.join(totals, "host").where(
        (F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") >= F.col("host_pages")) & (F.col("token") != 0))
    classes = common.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens"))
    return (classes.where(F.size("tokens") >= LEAST_CLASS)
            .groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the ``template`` of their host, null if it has none.

    Templates of up to ``BROADCAST_TOKENS`` tokens in all are sent to the pages, which stay where
    they are.  Larger ones meet them by a shuffle, each host dealt to ``HOST_PARTS`` tasks.
    """
    templates = materialize(templates, "templates")
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_TOKENS:
        return pages.join(F.broadcast(templates), "host", "left")
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)))
    copies = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<long>")))
    return dealt.join(copies, ["host", "part"], "left").drop("part")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``page_id, url, html``.

    A null or empty html has an empty text.  Pages without a url or alone on their host have no
    template and are judged by their elements only.  Repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    pages = pages.withColumn("host", F.nullif(host, F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict = {}
            found = []
            for host, template, html in zip(batch.column("host").to_pylist(), batch.column("template"),
                                            batch.column("html").to_pylist()):
                if host not in held:
                    held[host] = frozenset(template.as_py() or ())
                found.append(main_text(html, held[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"),
                                              pa.array(found, pa.string())], ["page_id", "url", "text"])

    return (with_templates(pages, host_templates(pages)).select("page_id", "url", "host", "html", "template")
            .mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
