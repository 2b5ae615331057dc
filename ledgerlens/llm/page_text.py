"""Main text of web pages.

Elements that say what they are decide first: menus, adverts, forms and the like
go.  What else belongs to the template is told by differencing: each page is
paired with the pages of the nearest URL paths on its host that are not copies of
it, their text blocks are aligned by longest common subsequence, and shared blocks
are deleted.  Of an article, only parts with a class or id of their own that both
neighbours have from beginning to end are deleted, such as a notice or a box of
links.  So paragraphs that an article quotes from another one stay.
"""

from __future__ import annotations

import collections
import html
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.staging import staged

# A tag that never ends takes the rest of the page, as in browsers; so no part of a page is scanned once per tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?:(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|(?P<loose>[^>]*)(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that hold other blocks and so have to be tracked until they end.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol",
              "dl", "table", "menu", "dialog", "button", "select", "fieldset", "figure", "details"}
#: Other elements that begin a new block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "br", "hr", "pre", "blockquote",
          "figcaption", "caption", "address", "summary", "center"}
#: Elements that never belong to the main text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Classes, ids and roles that mark such a part, unless it holds the article or main element.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie",
               "cookies", "consent", "notice", "sidebar", "menu", "navbar", "nav", "navigation", "breadcrumb", "breadcrumbs",
               "footer", "comment", "comments", "respond", "disqus", "share", "social", "related", "newsletter", "subscribe",
               "popup", "modal", "complementary", "contentinfo", "search", "login"}
PATH = r"^\w+://[^/?#]*([^?#]*)"
#: Classes of articles that are readers' comments.
COMMENTS = {"comment", "comments", "comment-body"}
#: First parts of compound names that say what an element has or lacks, not what it is.
ADJECTIVES = {"has", "with", "no", "not", "without", "is"}
#: A page is a copy of another that has at least this share of its characters in equal blocks.
COPY_SHARE = 0.95


def is_aside(name: str) -> bool:
    """Whether a class or id inside an article, such as ``comment-list``, names a part that is not its text."""
    words = re.split("[-_]+", name)
    return words[0] not in ADJECTIVES and not ASIDE_NAMES.isdisjoint(words)


def blocks(page: str) -> tuple[list[str], list[str], list[int]]:
    """The text blocks inside articles (or else the main element), and those that no element claims, in page order.

    Then, for each of the former, the number of the article's part with a class or
    id that holds it, or 0."""
    article, main, loose, spare = [], [], [], []
    parts, part, n_parts = [], 0, 0
    stack: list[tuple[str, bool, bool, list[str], int]] = []
    aside, named, target, text, at = False, False, loose, [], 0
    open_tags = collections.Counter()

    def flush() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block and not (aside or named):
                target.append(block)
                if target is article:
                    parts.append(part)
            text.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BLOCKS:
            flush()
        elif tag in CONTAINERS:
            flush()
            if not m["end"]:
                stack.append((tag, aside, named, target, part))
                open_tags[tag] += 1
                names = set()
                for _, *value in _ATTRIBUTE.findall(m["rest"] or m["loose"] or ""):
                    names.update("".join(value).lower().split())
                inside = target is article or target is spare
                # The header of an article holds its title, that of the page its logo and menus.
                aside = aside or tag in ASIDE or tag == "header" and not inside
                if inside and names and not part:
                    part = n_parts = n_parts + 1
                if tag == "article" and not names.isdisjoint(COMMENTS):
                    named = True
                elif not inside and (tag == "article" or tag == "main" and target is loose):
                    named = False       # what the parts around it are called says nothing about it
                    target = article if tag == "article" else main
                elif tag not in ("html", "body", "main", "article"):
                    named = named or not names.isdisjoint(ASIDE_NAMES)
                    if inside and any(map(is_aside, names)):
                        target = spare
            elif open_tags[tag]:
                while True:
                    name, aside, named, target, part = stack.pop()
                    open_tags[name] -= 1
                    if name == tag:
                        break
    text.append(page[at:])
    flush()
    if not article and spare:       # an article is never all asides
        article, parts = spare, [0] * len(spare)
    return article or main, loose, parts if article else [0] * len(main)


def _prefix_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``, by bit-parallel rows."""
    where: dict = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for x in a:
        both = row & where.get(x, 0)
        row = (row + both | row - both) & full
    bits = np.unpackbits(np.frombuffer((~row & full).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[:len(b)], dtype=np.int64)])


def shared(a: list, b: list) -> list[bool]:
    """Which items of ``a`` lie on a longest common subsequence with ``b``; memory stays linear in both."""
    if not a or not b:
        return [False] * len(a)
    if len(a) == 1:
        return [a[0] in b]
    middle = len(a) // 2
    left, right = _prefix_lengths(a[:middle], b), _prefix_lengths(a[:middle - 1:-1], b[::-1])
    cut = int(np.argmax(left + right[::-1]))
    return shared(a[:middle], b[:cut]) + shared(a[middle:], b[cut:])


def _outlines(pages: pa.Array) -> pa.Array:
    """Hashes and lengths of the unclaimed blocks and of an article's, and whether differencing has to decide on them."""
    rows = []
    for page in pages.to_pylist():
        own, loose, parts = blocks(page or "")
        rows.append({"loose": {"open": not own and bool(loose), "lines": _hashes(loose), "sizes": [len(x) for x in loose]},
                     "own": {"open": any(parts), "lines": _hashes(own), "sizes": [len(x) for x in own]}})
    side = pa.struct([("open", pa.bool_()), ("lines", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32()))])
    return pa.array(rows, pa.struct([("loose", side), ("own", side)]))


def is_copy(lines: list, sizes: list[int], other: list) -> bool:
    """Whether ``other`` has nearly all the text of ``lines``, so that differencing would leave nothing of it."""
    known = set(other)
    return sum(n for x, n in zip(lines, sizes) if x in known) >= COPY_SHARE * sum(sizes)


def _copies(lines: pa.Array, sizes: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([other is not None and is_copy(own, n, other)
                     for own, n, other in zip(lines.to_pylist(), sizes.to_pylist(), others.to_pylist())], pa.bool_())


def _hashes(lines: list[str]) -> list[bytes]:
    from hashlib import blake2b
    return [blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest() for x in lines]


def _without_copies(texts: list[str], near: list) -> tuple[list[bytes], list]:
    """Hashes of ``texts``, and those of ``near`` that are not copies of them."""
    lines, sizes = _hashes(texts), [len(x) for x in texts]
    return lines, [other for other in near if not is_copy(lines, sizes, other["lines"])]


def _main_text(pages: pa.Array, paths: pa.Array, near_loose: pa.Array, near_own: pa.Array) -> pa.Array:
    texts = []
    for page, path, beside, around in zip(pages.to_pylist(), paths.to_pylist(), near_loose.to_pylist(), near_own.to_pylist()):
        own, loose, parts = blocks(page or "")
        if not own and beside:
            lines, beside = _without_copies(loose, beside)
            if beside:
                closest = max(beside, key=lambda other: len(os.path.commonprefix([path, other["path"]])))
                own = [x for x, gone in zip(loose, shared(lines, closest["lines"])) if not gone]
        elif any(parts) and around:
            lines, around = _without_copies(own, around)
            if len(around) == 2:
                in_both = [all(x) for x in zip(*[shared(lines, other["lines"]) for other in around])]
                kept = {part for part, gone in zip(parts, in_both) if not (part and gone)}
                own = [x for x, part in zip(own, parts) if part in kept] or own
        texts.append("\n".join(own or loose))
    return pa.array(texts, pa.string())


def outlines(pages: DataFrame) -> DataFrame:
    """page_id, host and path of the pages with a URL, and the outlines of their unclaimed blocks and of their articles."""
    outline = F.arrow_udf(_outlines, ", ".join(f"{side} struct<open: boolean, lines: array<binary>, sizes: array<int>>"
                                              for side in ("loose", "own"))).asNondeterministic()
    return (pages.select("page_id", F.regexp_extract("url", r"^\w+://([^/?#]*)", 1).alias("host"),
                         F.regexp_extract("url", PATH, 1).alias("path"), outline("html").alias("o"))
            .filter("host <> ''").select("page_id", "host", "path", "o.*"))


def neighbours(outlined: DataFrame) -> DataFrame:
    """page_id, path and ``near``, the lines of the closest pages before and after it in URL order on its host, for ``open`` pages.

    Pages that it is a copy of are passed over.  URLs are ordered over all
    partitions, and each partition is completed by the ends of the other ones, so
    a host with any number of pages, or of copies, is spread evenly.  Rows that
    repeat a page get one row."""
    copy = F.arrow_udf(_copies, "boolean")
    url_order = ("host", "path", "page_id")
    ordered = staged(outlined.filter("size(lines) > 0").repartitionByRange(*url_order).withColumn("part", F.spark_partition_id()),
                     "page_outlines_by_url")
    place = F.struct(*url_order, "lines")
    within, across = Window.partitionBy("part").orderBy(*url_order), Window.orderBy("part")
    ends = (ordered.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .select("part", F.lag("last").over(across).alias("last"), F.lead("first").over(across).alias("first")))
    # One row of ends per partition.
    beside = (ordered.join(F.broadcast(ends), "part")
              .withColumns({"before": F.coalesce(F.lag(place).over(within), "last"),
                            "after": F.coalesce(F.lead(place).over(within), "first")}).drop("first", "last"))
    sides = ("before", "after")
    # A copy has no neighbour of its own on that side; an array marks one even where the URLs end.
    lines = lambda side: F.when(F.col(side)["host"] == F.col("host"), F.col(side)["lines"])
    beside = beside.withColumns({f"{side}_copy": copy("lines", "sizes", lines(side)) for side in sides})
    beside = staged(beside.select(*url_order, "part", "open", *[
        F.when(~F.col(f"{side}_copy"), F.array(side)).alias(side) for side in sides]), "page_sides")
    # It takes that of the page it copies, which may lie in another partition.
    place = F.struct(*url_order)
    known = lambda side: F.when(F.col(side).isNotNull(), place)
    carried = beside.groupBy("part").agg(F.max_by("before", known("before")).alias("before"),
                                         F.min_by("after", known("after")).alias("after"))
    back = {"before": (within, across), "after": (Window.partitionBy("part").orderBy(*[F.desc(c) for c in url_order]),
                                                  Window.orderBy(F.desc("part")))}
    carried = carried.select("part", *[F.last(side, True).over(back[side][1].rowsBetween(Window.unboundedPreceding, -1))
                                       .alias(f"far_{side}") for side in sides])
    near = F.concat(*[F.coalesce(F.last(side, True).over(back[side][0].rowsBetween(Window.unboundedPreceding, 0)), f"far_{side}")
                      for side in sides])
    return (beside.join(F.broadcast(carried), "part").withColumn("near", near).filter("open")
            .select("page_id", "path", F.filter("near", lambda n: n["host"] == F.col("host")).alias("near"))
            .select("page_id", "path", F.transform("near", lambda n: F.struct(n["path"].alias("path"), n["lines"].alias("lines"))).alias("near"))
            .groupBy("page_id", "path").agg(F.max("near").alias("near")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by line feeds.  A null page is empty.  A page without an
    article keeps all its unclaimed blocks if it has no URL, or if its host has no
    other page near it but copies."""
    text = F.arrow_udf(_main_text, "string").asNondeterministic()
    outlined = staged(outlines(pages), "page_outlines")
    found = pages.select("page_id", "url", "html", F.regexp_extract("url", PATH, 1).alias("path"))
    for side in ("loose", "own"):
        near = neighbours(outlined.select("page_id", "host", "path", f"{side}.*")).withColumnRenamed("near", side)
        found = found.join(staged(near, f"page_neighbours_{side}"), ["page_id", "path"], "left")
    return (found.select("page_id", "url", text("html", "path", "loose", "own").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
