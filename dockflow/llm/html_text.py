"""Main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of tags from the root.  Each path has a
ratio of text length and one of punctuation marks to its number of blocks: article
paragraphs are long and punctuated, menus and labels are not.  The two are fused, smoothed
over neighbouring blocks, and paths over a threshold are content.  The smallest element
around most of the content is the article: its headings and short lines stay too, and so
does content elsewhere on the page.  If the page marks an article or main element around it,
that element gives the text instead.

Elements that are no content by tag, role or class are left out first, except those that
turn out to hold the article: a wrapper's class may name what stands beside it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.texts import read_text_table

# Comments, elements whose content is no text, other declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|title|select|canvas|video|audio)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'){0,200}+)>"
    r"|</?[a-zA-Z][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

# Tags that start or end a block of text; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody
    tfoot thead tr ul""".split())
EMPTY = frozenset("hr".split())
# A start of one of these ends an open element of the same group.
ENDS_OPEN = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
SPACING = frozenset("br td th img option wbr".split())

NEVER_CONTENT = frozenset("nav footer aside form menu dialog head fieldset button".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
NEVER_NAMES = frozenset("""ad ads advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation
    menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter
    subscribe subscription signup login share sharing social related recommended recommendations comment comments discussion
    disqus replies respond pagination pager toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies respond".split())
# Share of a page's text outside links above which an element is content whatever its class or role says.
# Comments are often longer than the article, and navigation by tag or role is never content by its length.
MOST, NEARLY_ALL, NEVER = 0.5, 0.9, 1.0
THRESHOLD = 0.1  # of the page's mean path score, weighted by text
ELSEWHERE = 0.5  # the same for content outside the article's element
ARTICLE_SHARE = 0.8  # of the content, that the article's element holds at least
MOST_DEPTH = 100  # elements nested deeper count as part of the one around them
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")


@dataclass
class Block:
    path: tuple[str, ...]
    elements: tuple[int, ...]  # the elements of the path, by number
    text: str
    linked: int  # characters inside links
    doubts: tuple[tuple[int, int, float], ...]  # elements around it that look like no content: depth, number, share


def share_needed(tag: str, attributes: str, inside_article: bool) -> float:
    """Share of the page's text that an element must exceed to be content; 0 if nothing speaks against it."""
    needed = 0.0
    if tag in ("form", "fieldset"):
        needed = MOST
    elif tag in NEVER_CONTENT or tag == "header" and not inside_article:
        return NEVER
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return NEVER
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return NEVER
        if name == "role" and value.lower() in NEVER_ROLES:
            needed = max(needed, MOST if value.lower() == "form" else NEVER)
        if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
            parts = {part.lower() for part in NAME_PART.findall(value)}
            if parts & NEVER_NAMES:
                needed = max(needed, NEARLY_ALL if parts & COMMENT_NAMES else MOST)
    return needed


def text_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, each with the elements around it that look like no content."""
    blocks: list[Block] = []
    path: list[str] = []
    elements: list[int] = []
    dropped: int | None = None  # depth of an open button
    doubts: list[tuple[int, int, float]] = []
    doubted = 0
    parts: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        if parts and (text := SPACE.sub(" ", html.unescape("".join(parts))).strip()):
            blocks.append(Block(tuple(path), tuple(elements), text, linked, tuple(doubts)))
        parts.clear()
        linked = 0

    def enter(tag: str) -> None:
        if len(path) < MOST_DEPTH:
            path.append(tag)
            elements.append(at)

    # Markup that the page's end cuts off is no text.
    whole = page.rfind(">") + 1
    if cut := UNFINISHED.search(page, whole):
        page = page[:cut.start()]
    at = 0
    for m in [*MARKUP.finditer(page), None]:
        text = page[at:m.start() if m else len(page)]
        if text and dropped is None:
            parts.append(text)
            linked += len(text) * in_link
        if m is None:
            break
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = 0 if m[2] else 1
        elif tag in SPACING:
            parts.append(" ")
        if tag not in BLOCKS:
            if not m[2] and tag in NEVER_CONTENT and dropped is None:
                dropped = len(path)
                enter(tag)
            elif m[2] and tag in NEVER_CONTENT and tag in path:
                del path[len(path) - 1 - path[::-1].index(tag):]
                del elements[len(path):]
                dropped = None if dropped is not None and len(path) <= dropped else dropped
            continue
        flush()
        if m[2]:
            if tag in path:
                del path[len(path) - 1 - path[::-1].index(tag):]
        elif tag not in EMPTY:
            if path and path[-1] in ENDS_OPEN.get(tag, ()) or path and path[-1] == "p":
                path.pop()
        del elements[len(path):]
        if dropped is not None and len(path) <= dropped:
            dropped = None
        while doubts and len(path) <= doubts[-1][0]:
            doubts.pop()
        if not m[2] and tag not in EMPTY:
            if needed := share_needed(tag, m[4], "article" in path or "main" in path):
                doubted += 1
                doubts.append((len(path), doubted, needed))
            enter(tag)
    flush()
    return blocks


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Fused ratio of text and punctuation per block of each path, smoothed over neighbours in the page."""
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        held = sums[b.path]
        held[0] += 1
        held[1] += len(b.text) - b.linked
        held[2] += len(PUNCTUATION.findall(b.text))
    fused = {path: (size / n) * (0.1 + marks / n) for path, (n, size, marks) in sums.items()}
    raw = [fused[b.path] for b in blocks]
    smooth = [(raw[max(0, i - 1)] + 2 * x + raw[min(len(raw) - 1, i + 1)]) / 4 for i, x in enumerate(raw)]
    out: dict[tuple[str, ...], float] = defaultdict(float)
    for b, x in zip(blocks, smooth):
        out[b.path] += x / sums[b.path][0]
    return out


def without_doubtful(blocks: list[Block]) -> list[Block]:
    """The blocks outside elements that look like no content, unless those hold the article or most of the text."""
    if not any(b.doubts for b in blocks):
        return blocks
    around: dict[tuple, int] = defaultdict(int)  # text of articles, by the doubtful elements around them
    held: dict[tuple, int] = defaultdict(int)
    total = 0
    for b in blocks:
        size = len(b.text) - b.linked
        total += size
        for doubt in b.doubts:
            held[doubt] += size
        article = min((b.path.index(tag) for tag in ("article", "main") if tag in b.path), default=None)
        if article is not None and all(depth < article for depth, _, _ in b.doubts):
            around[b.doubts] += size
    content = {doubt for doubt, size in held.items() if size > doubt[2] * total}
    if around:  # an article inside comments or the like has more such elements around it than the page's own
        content.update(min(around, key=lambda doubts: (len(doubts), -around[doubts])))
    return [b for b in blocks if content.issuperset(b.doubts)]


def article_element(content: list[Block]) -> tuple[int | None, bool]:
    """The smallest element that holds most of the content, and whether the page marks it.

    An article or main element around that one comes first, and its text counts ten times.
    Returns None if the content has no element in common.
    """
    sizes: dict[int, int] = defaultdict(int)
    total = 0
    for b in content:
        size = (len(b.text) - b.linked + 1) * (10 if {"article", "main"} & set(b.path) else 1)
        total += size
        for element in b.elements:
            sizes[element] += size
    holding = {element for element, size in sizes.items() if size >= ARTICLE_SHARE * total}
    around = max(([*zip(b.path, b.elements)] for b in content), key=lambda path: sum(e in holding for _, e in path))
    around = [(tag, element) for tag, element in around if element in holding]
    marked = [element for tag, element in around if tag in ("article", "main")]
    return (marked or [e for _, e in around[-1:]] or [None])[0], bool(marked)


def main_text(page: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if the page has none."""
    blocks = without_doubtful(text_blocks(page or ""))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    mean = sum(scores[b.path] * len(b.text) for b in blocks) / sum(len(b.text) for b in blocks)
    content = [b for b in blocks if scores[b.path] >= THRESHOLD * mean and b.linked < len(b.text)]
    if not content:
        return ""
    article, marked = article_element(content)
    inside = lambda b: article in b.elements and (2 * b.linked < len(b.text) or scores[b.path] >= THRESHOLD * mean)
    return "\n\n".join(b.text for b in blocks if inside(b) or not marked and scores[b.path] >= ELSEWHERE * mean)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(page: Column) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""
    return _main_text(page)


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_text_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
