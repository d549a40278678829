"""Main text of web pages: markup names the article, repetition within the host shows boilerplate.

Text inside a page's article is its main text.  Everything else on the page, or the whole page if it
marks no article, goes into a stream of tokens.  The streams of some pages at a time are laid end to end
and their suffixes sorted; equal neighbours are runs that pages share, such as menus and notices.  The pages
of each run are then added up over the whole host, copies of a page as one.  Blocks covered by runs of several
pages are removed, and what is left of a page without an article is its main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.llm.text import stored

#: Comments, and elements whose content is not text of the page.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|math|iframe|object|head|title|textarea|select|canvas|audio|video)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)|[!?/][^>]*)>""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements around the article, not of it; a header inside an article holds its headline.
CHROME = frozenset("nav footer aside form menu dialog button fieldset".split())
#: Those that can also be wrapped around a whole page.
WRAPPERS = frozenset("form fieldset".split())
#: Words of class, id and role names that mark such elements.
CHROME_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|comments?|replies|respond|disqus|related|recommended|sidebar|widget|menu|nav|navbar|navigation|"
    r"breadcrumbs?|pagination|footer|complementary|contentinfo)"
)
CHROME_NAME = re.compile(rf"(?:^|[\s_-]){CHROME_WORDS}(?:$|[\s_-])", re.IGNORECASE)
#: An id of such words alone, and words for parts of a page.  Ids made from headings, as "related-work", have others.
CHROME_ID = re.compile(
    rf"(?:(?:{CHROME_WORDS}|area|bar|block|box|bottom|container|form|inner|left|list|main|outer|panel|posts|right|section|top|wrap|wrapper|\d+)(?:[\s_-]+|$))+",
    re.IGNORECASE,
)
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
#: Names of elements whose articles are comments or teasers, never the page's own.
APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:comments?|replies|respond|disqus|related|recommended|navigation|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

#: Tokens in a run, a power of two, and how many different pages of a host share it at least if it is not main text.
RUN_TOKENS = 8
RUN_PAGES = 3
#: A block is boilerplate if shared runs cover this share of it.
COVERED = 0.8
#: Pages whose longest blocks, so many, are the same are copies of one page.
COPY_BLOCKS = 3
#: Tokens, about, whose suffixes are sorted together.
PART_TOKENS = 1_000_000
#: Odd factor between the hashes of neighbouring tokens in the hash of a run.
FACTOR = 0x9E3779B97F4A7C15
RUNS = "run long, contents array<long>, places array<struct<page:long,at:int>>"


def _chrome(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is chrome by its tag or names, and whether it is so whatever it holds."""
    if tag in ("html", "body"):
        return False, False
    apart = tag in CHROME and tag not in WRAPPERS
    if apart or ("=" not in attributes and "hidden" not in attributes.lower()):
        return tag in CHROME, apart
    found = ((kind.lower(), "".join(value)) for kind, *value in NAMES.findall(attributes))
    names = " ".join(value for kind, value in found if kind != "id" or (tag not in HEADINGS and CHROME_ID.fullmatch(value)))
    apart = bool(APART_NAME.search(names) or UNSEEN.search(attributes))
    return apart or tag in CHROME or bool(CHROME_NAME.search(names)), apart


class Element(NamedTuple):
    """An open element with what it is or lies in."""

    tag: str = ""
    #: Numbers of the elements that are chrome unless they are wrapped around the page.
    around: frozenset[int] = frozenset()
    apart: bool = False
    in_article: bool = False
    in_main: bool = False
    linked: bool = False


def _page_wrappers(blocks: list[tuple[str, int, Element]]) -> frozenset[int]:
    """Elements that look like chrome but are wrapped around the page's main text.

    These hold over half of the page's text outside links, or its only article or main element.
    """
    held = Counter()
    for _, size, place in blocks:
        held.update(dict.fromkeys(place.around, size))
    most = sum(size for _, size, _ in blocks) / 2
    wrappers = frozenset(number for number, size in held.items() if size > most)
    marked = [p.around - wrappers for _, _, p in blocks if p.in_article] or [p.around - wrappers for _, _, p in blocks if p.in_main]
    least = min(map(len, marked), default=0)
    if any(p.in_main and p.around <= wrappers for _, _, p in blocks):
        return wrappers
    return wrappers.union(*(around for around in marked if len(around) == least))


def split_page(html: str | None) -> tuple[str, list[str], list[bool]]:
    """The article's text, the other blocks of text in page order, and which of these may be main text.

    White space is one space, character references are decoded.  A page with ``main`` but no
    ``article`` has its main element as article.  Forms and elements with names like ``has-sidebar`` are
    chrome, but not where they are wrapped around the article or most of the page.
    """
    html = HIDDEN.sub(" ", html or "")
    open_tags = [Element()]
    # Text, its length outside links, and the element it lies in.
    blocks: list[tuple[str, int, Element]] = []
    parts: list[str] = []
    size = number = 0

    def add(part: str) -> None:
        nonlocal size
        parts.append(part)
        if not open_tags[-1].linked:
            size += len(part.strip())

    def end_block() -> None:
        nonlocal size
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, size, open_tags[-1]))
        size = 0

    at = 0
    for found in TAG.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        inline = tag in INLINE
        chrome, apart = _chrome(tag, attributes)
        if not inline or chrome:
            end_block()
        if closing:
            for depth in range(len(open_tags) - 1, 0, -1):
                name = open_tags[depth].tag
                if name == tag:
                    inner, outer = open_tags[depth], open_tags[depth - 1]
                    if (inner.around, inner.apart) != (outer.around, outer.apart):
                        end_block()
                    del open_tags[depth:]
                    break
                if inline and name not in INLINE:
                    break
        elif tag not in VOID:
            if not inline:
                # A new block ends an open paragraph, a new item the one before it.
                while open_tags[-1].tag in INLINE or open_tags[-1].tag == "p" or open_tags[-1].tag == tag == "li":
                    open_tags.pop()
            _, around, was_apart, in_article, in_main, linked = open_tags[-1]
            # A header outside the article is the site's; inside, it holds the headline.
            chrome = chrome or (tag == "header" and not (in_article or in_main))
            # Nothing inside an article is wrapped around it.
            apart = was_apart or apart or (chrome and in_article)
            if chrome and not apart:
                number += 1
                around |= {number}
            open_tags.append(Element(tag, around, apart, in_article or tag == "article", in_main or tag == "main", linked or tag == "a"))
    add(html[at:])
    end_block()
    wrappers = _page_wrappers([b for b in blocks if not b[2].apart])
    article, main, other, may_be = [], [], [], []
    for text, _, place in blocks:
        clean = not place.apart and place.around <= wrappers
        if clean and place.in_article:
            article.append(text)
        elif clean and place.in_main:
            main.append(text)
        else:
            other.append(text)
            may_be.append(clean)
    if not article:
        article = main
    elif main:
        other += main
        may_be += [False] * len(main)
    return " ".join(article), other, may_be


def content_key(text: str, other: list[str], may_be: list[bool]) -> int:
    """Equal for copies of a page: a hash of its article, or of its longest blocks that may be main text."""
    longest = sorted((block for block, clean in zip(other, may_be, strict=True) if clean), key=lambda b: (-len(b), b))
    return xxhash.xxh3_64_intdigest("\n".join([text] if text else longest[:COPY_BLOCKS])) - (1 << 63)


def run_ranks(tokens: np.ndarray) -> np.ndarray:
    """A number for each suffix of ``tokens``, equal where suffixes agree in a whole run of ``RUN_TOKENS``.

    Sorts the suffixes by doubling: ranks by the first 1, 2, 4, ... tokens.
    """
    rank, length = tokens, 1
    while length < RUN_TOKENS:
        after = np.full(len(rank), -1, np.int64)
        after[:-length] = rank[length:]
        _, rank = np.unique(rank * (len(tokens) + 2) + after + 1, return_inverse=True)
        length *= 2
    return rank


def runs_of_pages(pages: pd.DataFrame) -> pa.RecordBatch:
    """The different runs of each host among some pages, with the columns of ``RUNS``.

    ``run`` is a hash of the host and the tokens, ``contents`` has the content keys of up to ``RUN_PAGES``
    different pages with the run, and ``places`` says where it is on those that need their boilerplate removed.
    """
    words = [" ".join(blocks).split() for blocks in pages["other"]]
    page = np.repeat(np.arange(len(pages)), [len(w) for w in words])
    tokens, names = pd.factorize(np.array([w for own in words for w in own], object))
    hosts, host_names = pd.factorize(pages["host"].to_numpy(object))
    whole = np.flatnonzero(np.arange(len(page)) + RUN_TOKENS <= np.searchsorted(page, page, "right"))
    rank = run_ranks(tokens.astype(np.int64)) if len(whole) else tokens
    group = rank[whole] * len(host_names) + hosts[page[whole]]
    order = np.argsort(group, kind="stable")
    whole, group = whole[order], group[order]
    new_run = np.diff(group, prepend=-1) != 0
    first = np.flatnonzero(new_run)
    own_page = page[whole]
    run = pd.util.hash_array(host_names)[hosts[own_page[first]]]
    hashes = pd.util.hash_array(names)[tokens]
    for n in range(RUN_TOKENS):
        run = run * np.uint64(FACTOR) + hashes[whole[first] + n]
    number = np.cumsum(new_run) - 1
    needed = ~pages["marked"].to_numpy(bool)[own_page]
    ends = np.cumsum(np.bincount(number[needed], minlength=len(first)))
    at = whole - np.searchsorted(page, own_page)
    places = pa.StructArray.from_arrays(
        [pa.array(pages["page"].to_numpy()[own_page[needed]], pa.int64()), pa.array(at[needed], pa.int32())], ["page", "at"]
    )
    keys, key = np.unique(pages["content"].to_numpy(np.int64), return_inverse=True)
    pairs = np.unique(number * max(1, len(keys)) + key[own_page]) if len(number) else number
    of_run = pairs // max(1, len(keys))
    few = np.arange(len(pairs)) - np.searchsorted(of_run, of_run) < RUN_PAGES
    pairs, of_run = pairs[few], of_run[few]
    lists = [
        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], e)), pa.int32()), values)
        for e, values in ((np.cumsum(np.bincount(of_run, minlength=len(first))), pa.array(keys[pairs % max(1, len(keys))])), (ends, places))
    ]
    return pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), *lists], ["run", "contents", "places"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = batch.to_pandas()
        # A token has a character and a space at least.
        sizes = pages["other"].map(lambda blocks: sum(map(len, blocks)) // 2)
        for _, part in pages.groupby(sizes.cumsum() // PART_TOKENS):
            yield runs_of_pages(part)


def _without_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main text of pages without an article: blocks that may be main text and are not covered by runs at ``shared``."""
    for batch in batches:
        texts = []
        for other, may_be, shared in zip(batch["other"], batch["may_be"], batch["shared"], strict=True):
            sizes = np.array([len(block.split()) for block in other], np.int64)
            covered = np.zeros(sizes.sum() + 1, np.int64)
            if shared is not None:
                covered[(np.asarray(shared, np.int64)[:, None] + np.arange(RUN_TOKENS)).ravel()] = 1
            ends = np.cumsum(sizes)
            before = np.concatenate(([0], np.cumsum(covered)))
            own = np.array(may_be, bool) & (before[ends] - before[ends - sizes] < COVERED * sizes)
            texts.append(" ".join(block for block, keep in zip(other, own, strict=True) if keep))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, from ``page_id``, ``url`` and ``html``.

    The text of a null or empty page, or of one without main text, is empty.  Pages without a URL are
    compared with each other.  A run of ``RUN_TOKENS`` tokens is shared if ``RUN_PAGES`` different pages of the
    host have it, however large the host is; blocks covered by shared runs are boilerplate.  Repeated rows and
    other copies of a page each get their text and count as one page.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([split_page(html) for html in batch["html"]], columns=["text", "other", "may_be"])
            found["content"] = [content_key(*row) for row in found.itertuples(index=False)]
            yield pd.concat([batch[["page_id", "url", "host"]].reset_index(drop=True), found], axis=1)

    kind = pages.schema["page_id"].dataType.simpleString()
    result = f"page_id {kind}, url string, text string"
    streams = pages.select("page_id", "url", "html", host.alias("host")).mapInPandas(
        split, f"page_id {kind}, url string, host string, text string, other array<string>, may_be array<boolean>, content long"
    )
    split_pages = stored(streams.withColumn("page", F.monotonically_increasing_id()), "pages")
    marked = F.col("text") != ""
    runs = stored(split_pages.select("page", "host", "other", "content", marked.alias("marked")).mapInArrow(_count_runs, RUNS), "runs")
    often = (
        runs.select("run", F.explode("contents").alias("_content")).distinct().groupBy("run").agg(F.count("*").alias("_pages")).where(F.col("_pages") >= RUN_PAGES)
    )
    shared = (
        runs.where(F.size("places") > 0)
        .join(often, "run")
        .select(F.explode("places").alias("_place"))
        .groupBy(F.col("_place.page").alias("_page"))
        .agg(F.collect_list("_place.at").alias("shared"))
    )
    rest = split_pages.where(~marked).join(shared, F.col("page") == F.col("_page"), "left")
    cleaned = rest.select("page_id", "url", "other", "may_be", "shared").mapInPandas(_without_runs, result)
    return split_pages.where(marked).select("page_id", "url", "text").union(cleaned)
