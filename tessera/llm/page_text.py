"""Main text of web pages: the best contiguous region, where words count for it and tags against it.

What a tag costs is learned from pages that mark their own content with ``<article>`` or ``<main>``:
tags that stand outside the content, such as those of link lists, cost more than those within. One scan
over the page finds the region with the highest score. Elements whose names say that they are no
part of an article (menus, adverts, forms, comments and so on) are left out before.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 5_000  # about as many pages teach the costs of tags
INSIDE, UNKNOWN, OUTSIDE = 0.01, 0.2, 2.0  # costs, in words, of tags seen only in content, never, and only elsewhere

# Comments, elements whose content is no markup, other declarations, and tags. A quote begins a value
# only after an equals sign. What is not closed runs to the end of the page, as in browsers.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:(script|style|textarea|title|iframe|noscript)\b.*?(?:</\1\s*>|\Z)|[!?][^>]*(?:>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>"'=]|=\s*(?:"[^"]*"|'[^']*')|[="'])*+)(?:>|\Z))""",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content, which are never closed.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no part of an article.
APART = set("aside button canvas datalist dialog footer form head menu nav object select svg template".split())
# Words in class, id and role names of elements that are no part of an article.
APART_NAMES = set(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination paywall popup promo promoted promotion recommended related reply
    respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split()
)
# Names of page headers; those of articles hold the title and stay.
HEADERS = {"header", "site-header", "page-top", "top-header", "main-header", "topbar", "top-bar"}
# Names of elements that hold the article, and beginnings of names that only describe a layout.
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "entry-content", "post-content", "article-body", "main-content"}
LAYOUT = {"has", "is", "no", "with", "without"}


def is_apart(name: str, attributes: str, in_content: bool) -> bool:
    """Whether an element is no part of an article."""
    if name in APART or name == "header" and not in_content:
        return True
    if name in ("html", "body", "main"):
        return False
    own = " ".join(map("".join, NAMES.findall(attributes))).split()
    if not own or CONTENT_NAMES.intersection(own):
        return False
    parts = [[p.lower() for p in PARTS.findall(n)] for n in own]
    return any(p and p[0] not in LAYOUT and APART_NAMES.intersection(p) for p in parts) or (
        not in_content and not HEADERS.isdisjoint(own)
    )


def read_page(html: str, mark: str | None) -> Iterator[tuple[str, str, bool]]:
    """Tags and texts of a page in order: (tag, text, within the marking element).

    Closing tags begin with a slash. Elements that are no part of an article are left out.
    """
    at = depth = marked = 0
    content_seen, apart = False, ""  # the element being left out, and how many of its name are open
    for found in MARKUP.finditer(html):
        if at < found.start() and not apart:
            yield "", unescape(html[at : found.start()]), marked > 0
        at = found.end()
        if not found[3]:
            continue
        name, closing = found[3].lower(), bool(found[2])
        if name in ("article", "main") and not closing and not content_seen and not is_apart(name, found[4], True):
            content_seen, apart = True, ""  # what was left out until here lacks its own end
        if apart:
            if name == apart:
                depth += -1 if closing else 1
                apart = apart if depth else ""
        elif not closing and name not in EMPTY and is_apart(name, found[4], marked > 0):
            apart, depth = name, 1
            yield name, "", marked > 0
        else:
            if name == mark:
                marked = max(0, marked + (-1 if closing else 1))
            yield "/" * closing + name, "", marked > 0
    if at < len(html) and not apart:
        yield "", unescape(html[at:]), marked > 0


def marking(html: str) -> str | None:
    """The element with which a page marks its content."""
    return next((m for m in ("article", "main") if re.search(rf"<{m}[\s>]", html, re.I)), None)


def contexts(tokens: Iterator[tuple[str, str, bool]]) -> Iterator[tuple[str, str, str, bool]]:
    """Adds each tag's context: the tag itself, after the one before it if no text lies between."""
    last = ""
    for tag, text, inside in tokens:
        yield f"{last} {tag}" if tag and last else tag, tag, text, inside
        last = tag if tag else last if text.isspace() else ""


def main_text(html: str | None, costs: dict[str, float], mark: str | None = None) -> str:
    """The text of the best region: its blocks in page order, joined by two line ends."""
    blocks, best, run, gap, begin, region = [[]], 0.0, 0.0, 0.0, (0, 0), None
    for context, tag, text, inside in contexts(read_page(html or "", mark)):
        if tag:
            # Within an element that marks the content, tags say little.
            gap += costs.get(context, UNKNOWN) * (0.1 if inside else 1)
            if tag.lstrip("/") not in INLINE:
                blocks.append([])
            elif tag == "br":
                blocks[-1].append(" ")
            continue
        words = len(text.split())
        blocks[-1].append(text)
        if not words:
            continue
        here = (len(blocks) - 1, len(blocks[-1]) - 1)
        if run <= gap:
            run, gap, begin = 0.0, 0.0, here
        run, gap = run - gap + (words if inside or not mark else -words), 0.0
        if run > best:
            best, region = run, (begin, here)
    if not region:
        return ""
    (first, start), (last, end) = region
    blocks[last] = blocks[last][: end + 1]
    blocks[first] = blocks[first][start:]
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks[first : last + 1])))


def page_text(html: str | None, costs: dict[str, float]) -> str:
    mark = marking(html or "")
    return main_text(html, costs, mark) or (main_text(html, costs) if mark else "")


def tag_costs(pages: DataFrame, most: int = LABELLED_PAGES) -> dict[str, float]:
    """What each tag costs in its context, in words, learned from about ``most`` of the pages that mark their content.

    Contexts seen on fewer than five pages are left out; at most 2,000 are kept.
    """
    total = pages.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, inside = Counter(), Counter()
            for html in batch.column("html").to_pylist():
                if mark := marking(html):
                    tags = [(context, within) for context, tag, _, within in contexts(read_page(html, mark)) if tag]
                    seen.update({context for context, _ in tags})
                    inside.update({context for context, within in tags if within})
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()), pa.array([inside[c] for c in seen], pa.int64())], names=["context", "pages", "inside"])

    part = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < (1 << 20) * min(1.0, most / max(total, 1))
    found = pages.filter(F.col("html").isNotNull() & part).select("html").mapInArrow(count, "context string, pages long, inside long")
    known = found.groupBy("context").agg(F.sum("pages").alias("pages"), F.sum("inside").alias("inside")).filter("pages >= 5")
    share = lambda r: r.inside / r.pages
    return {r.context: INSIDE * share(r) + OUTSIDE * (1 - share(r)) for r in known.orderBy(F.desc("pages"), "context").limit(2_000).collect()}


def extract(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """All columns of ``pages`` but ``html``, and ``text``, the page's main text.

    Character references are decoded, and white space within a block becomes one space. Null and
    empty pages and pages without words have an empty text. Repeated rows are kept. ``costs`` are those of
    ``tag_costs``, by default learned from the pages themselves. A column named ``text`` gives way to the result.
    """
    costs = tag_costs(pages) if costs is None else costs
    carried = [c for c in pages.columns if c not in ("html", "text")]
    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in carried)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(h, costs) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), texts], names=[*carried, "text"])

    return pages.select(*carried, "html").mapInArrow(read, f"{fields}text string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
