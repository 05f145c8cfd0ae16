"""The main text of web pages by tag-path ratios.

A page is read as a list of text blocks, each under its path of block-level
tags. Text length and punctuation are summed per path and set against the
path's number of blocks and its linked text: prose gives high ratios, menus and
notices low ones. Both ratios are smoothed over neighbouring blocks and
multiplied. If the page has an article or main element, the paths above a
threshold choose the one that holds the text, and all its blocks are content.
Elsewhere every path above the threshold is content, and so are headings and
short blocks between or directly around such blocks.
Containers that name themselves as menus, adverts, comments and the like, and
elements that never hold prose, are left out beforehand, unless they hold the
page's article.

Defined results: null or empty html gives an empty text; markup cut off in the
middle is read as far as it goes; repeated rows give the same text; other
columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: A tag ends at its ``>`` or, if that is missing, at the next tag; a quote only counts after an equals sign. Nothing
#: is read twice (``*+``), so broken markup takes no longer than sound one.
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)(?:>|(?=<)|\Z)|<[!?/][^<>]*+(?:>|(?=<)|\Z)", re.S | re.I)
DEEPEST = 512  # open elements; further ones lie beside each other, as in browsers
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names in a class, id or role that mark a container as no part of the article.
ASIDE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
                  "dialog disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo "
                  "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Words that add nothing to such a name, as in comment-list. Any other word leaves it open what the container holds.
PLAIN = frozenset("area bar block bottom box container inner item items left list right section site top wrap wrapper".split())
NO_PROSE = frozenset("nav footer aside form button select dialog menu head header".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new element of these kinds ends an open one that can't contain it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
BLOCK_END = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                      "ol p pre section table ul".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figcaption li dd".split())
STOPS = re.compile(r"[.,;:!?。，！？]")
SPACE = re.compile(r"\s+")


def names_aside(attributes: str, within: bool) -> bool:
    """Whether a class, id or role is the name of an aside; has-sidebar and entry-header are none, nor is an article's header."""
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.findall(r"[a-z]+", name))
            if words & ASIDE and words <= ASIDE | PLAIN and not (within and "header" in words):
                return True
    return False


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Path, text and length of linked text of each block outside of menus and the like."""
    # An open element is a list of its name and whether it is an aside, which an article further in can revoke.
    found, stack, parts, linked, links, articles = [], [], [], 0, 0, 0
    opened: Counter[str] = Counter()  # the names on the stack

    def close_block() -> None:
        nonlocal parts, linked
        if parts:
            found.append((tuple(name for name, _ in stack), "".join(parts), linked, [e for e in stack if e[1]]))
        parts, linked = [], 0

    def close(depth: int) -> None:
        opened.subtract(name for name, _ in stack[depth:])
        del stack[depth:]

    def text_until(end: int) -> None:
        nonlocal linked
        if end > at:
            parts.append(page[at:end])
            linked += (end - at) * bool(links)

    at = 0
    for token in TOKENS.finditer(page):
        text_until(token.start())
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            links = (0 if token[2] else 1) if name == "a" else links
        elif name == "br":
            parts.append(" ")
        elif token[2]:
            close_block()
            if opened[name]:
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name))
        else:
            close_block()
            if len(stack) == DEEPEST or name in BLOCK_END and stack and stack[-1][0] == "p":
                close(len(stack) - 1)
            while stack and stack[-1][0] in ENDS.get(name, ()):
                close(len(stack) - 1)
            if name not in VOID:
                within = bool(opened["article"] or opened["main"])
                aside = name in NO_PROSE and not (name == "header" and within)
                # Inside an article, a header holds its title, and further articles are comments or teasers.
                if name not in ("body", "html", "main") and not (name == "article" and not opened["article"]):
                    aside = aside or names_aside(token[4] or "", within)
                if name == "main" or name == "article" and not articles:
                    for element in stack:
                        element[1] = False
                articles += name == "article"
                stack.append([name, aside])
                opened[name] += 1
    text_until(len(page))
    close_block()
    kept = ((path, SPACE.sub(" ", html.unescape(text)).strip(), linked) for path, text, linked, above in found if not any(e[1] for e in above))
    return [block for block in kept if block[1]]


def smoothed(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, nearer ones counting more."""
    weights = np.array([1, 2, 4, 2, 1], dtype=float)
    return np.convolve(values, weights, "same") / np.convolve(np.ones(len(values)), weights, "same") if len(values) > 4 else values


def main_text(page: str | None) -> str:
    """The article's blocks in page order, two line ends between them."""
    found = blocks(page or "")
    if not found:
        return ""
    totals: dict[tuple[str, ...], np.ndarray] = {}
    for path, text, linked in found:
        totals[path] = totals.get(path, np.zeros(4)) + (len(text), len(STOPS.findall(text)), 1, linked)
    # Text and punctuation for each block of a path, less what is linked.
    length = smoothed(np.array([max(0.0, totals[p][0] - totals[p][3]) / totals[p][2] for p, _, _ in found]))
    stops = smoothed(np.array([totals[p][1] / totals[p][2] for p, _, _ in found]))
    fused = np.log1p(length) * np.log1p(1 + stops)
    threshold = fused.mean() - fused.std()

    def named(path: tuple[str, ...]) -> tuple[str, ...]:
        """The path down to its article or main element, if it has one."""
        return next((path[:k + 1] for k, name in enumerate(path) if name in ("article", "main")), ())

    weights: dict[tuple[str, ...], float] = {}
    for (path, text, linked), score in zip(found, fused):
        if named(path):
            weights[named(path)] = weights.get(named(path), 0.0) + (score >= threshold) * score * max(1, len(text) - linked)
    if weights:
        best = max(weights, key=weights.get)
        return "\n\n".join(text for path, text, _ in found if path[:len(best)] == best)

    # Menus can lie in containers just like the text's. A block of links is one, unless it is
    # a single paragraph of them in the midst of prose.
    links = [2 * linked >= len(text) for _, text, linked in found]
    menu = [own and not (0 < k < len(found) - 1 and not links[k - 1] and not links[k + 1]
                         and (path[-1:] and path[-1] in PARAGRAPHS or 2 * totals[path][3] < totals[path][0]))
            for k, (own, (path, _, _)) in enumerate(zip(links, found))]
    chosen = {path for (path, _, _), score, out in zip(found, fused, menu) if score >= threshold and not out}
    keep = [path in chosen and not out for (path, _, _), out in zip(found, menu)]
    for order in (range(1, len(found)), range(len(found) - 2, -1, -1)):
        for k in order:  # what touches content is content, up to the next menu
            keep[k] = keep[k] or not menu[k] and keep[k - 1 if order.step > 0 else k + 1]
    return "\n\n".join(text for (_, text, _), own in zip(found, keep) if own)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract(read_table(spark, folder, "pages"))
