"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with the path of elements from the root
to it. Text length and punctuation are summed per path, smoothed with the
blocks around it, and fused into one score: prose scores high, menus and
captions low. Blocks whose path scores at least the standard deviation are
selected. The text is then everything in the article, or else the smallest
container, that holds them, so short headings and lists between them stay.
Parts that are never content by their tag or name are left out from the start,
but for named ones that hold most of the page's prose.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLDS = 0.6  # of the selected score, for an article to be the page's only one

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                   r"|<[!?/][^>]*+>|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>", re.S)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
NEVER = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "template", "svg", "object",
         "audio", "video", "canvas", "fieldset", *RAW}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "center", "table", "tbody", "tr", "td", "header"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
ENDED_BY_BLOCK = {"p"}
ENDED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}
# class, id and role names of parts around an article
AROUND = {"nav", "navbar", "navigation", "menu", "header", "masthead", "footer", "sidebar", "aside", "ad", "ads",
          "advert", "adverts", "advertisement", "promo", "promotion", "sponsor", "sponsored", "banner", "cookie",
          "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription",
          "signup", "share", "sharing", "social", "related", "recommended", "comment", "comments", "reply", "replies",
          "disqus", "respond", "breadcrumb", "breadcrumbs", "pagination", "pager", "widget", "toolbar", "login", "search"}
# The same as parts of names like comment-list; others, such as header, also name parts of an article there.
AROUND_PARTS = AROUND - {"header", "masthead", "banner", "search", "notice", "overlay", "social", "reply"} | {"notification"}
# Parts of names that tell how an element looks or behaves, as in has-sidebar and comments-open.
STATES = {"has", "no", "not", "with", "without", "is", "open", "opened", "closed", "enabled", "disabled", "on", "off", "page", "layout", "left", "right"}


def _is_around(tag: str, path: list) -> bool:
    return tag in NEVER or tag == "header" and not any(p[0] in ("article", "main") for p in path)


def _is_named_around(tag: str, attributes: str) -> bool:
    if tag in ("html", "body") or "=" not in attributes:
        return False
    names = [name for value in NAMES.findall(attributes) for name in value.strip("\"'").lower().split()]
    return not AROUND.isdisjoint(names) or any(
        not AROUND_PARTS.isdisjoint(parts) and STATES.isdisjoint(parts) for parts in (re.split("[-_]+", n) for n in names) if len(parts) > 1)


def _without_named(found: list, named: set[int]) -> list:
    """The blocks outside the ``named`` elements, save those elements that hold most of the prose.

    An element beside the page's article is around it, however long.
    """
    prose, inside = 0, defaultdict(int)
    for numbers, _, line in found:
        size = len(line) if any(mark in line for mark in ".!?") else 0
        prose += size
        for n in named.intersection(numbers):
            inside[n] += size
    articles = [numbers for numbers, tags, _ in found if "article" in tags]
    within = named.intersection(set().union(*articles)) if articles else named
    left_out = {n for n in named if 2 * inside[n] <= prose or n not in within}
    return [block for block in found if left_out.isdisjoint(block[0])]


def blocks(page: str) -> list[tuple[tuple[int, ...], tuple[str, ...], str]]:
    """(element numbers, tag path, text) of every block outside the parts that are never content, in page order."""
    found: list = []
    path: list[tuple[str, int]] = []
    skipped = None  # depth of the element that is being left out
    text: list[str] = []
    place, element = 0, 0
    named: set[int] = set()

    def close() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            found.append((tuple(n for _, n in path), tuple(t for t, _ in path), line))
        text.clear()

    while token := TOKEN.search(page, place):
        if skipped is None:
            text.append(page[place:token.start()])
        place = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            continue
        ends, attributes = token[1] or token[4], token[3] or token[6] or ""
        # inline elements are followed only if they are named parts, or inside one of the same tag
        if tag in INLINE and (tag in VOID or not any(p[0] == tag for p in path)
                              and (ends or not _is_named_around(tag, attributes))):
            if tag in ("br", "wbr", "img"):
                text.append(" ")
            continue
        if skipped is None:
            close()
        if ends:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
            if skipped is not None and len(path) <= skipped:
                skipped = None
            continue
        if path and (path[-1][0] in ENDED_BY_BLOCK or path[-1][0] == tag and tag in ENDED_BY_SAME):
            path.pop()
            if skipped is not None and len(path) <= skipped:
                skipped = None
        if tag in VOID or attributes.endswith("/") and tag in ("svg", "path"):
            continue
        if tag in RAW:  # its content is not markup
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
            continue
        if skipped is None and _is_around(tag, path):
            skipped = len(path)
        element += 1
        if _is_named_around(tag, attributes):
            named.add(element)
        path.append((tag, element))
    if skipped is None:
        text.append(page[place:])
        close()
    return _without_named(found, named) if named else found


def main_text(page: str | None) -> str:
    """The blocks of the page's main text, one per line; empty for a null page or one without text."""
    found = blocks(page or "")
    if not found:
        return ""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, path, line in found:
        length[path] += len(line)
        marks[path] += sum(map(line.count, ".,;:!?"))
        count[path] += 1
    ratio = [length[p] / count[p] * (1 + marks[p] / count[p]) for _, p, _ in found]
    smooth = [sum(ratio[max(0, i - 1):i + 2]) / len(ratio[max(0, i - 1):i + 2]) for i in range(len(ratio))]
    fused = defaultdict(float)
    for r, s, (_, path, _) in zip(ratio, smooth, found):
        fused[path] += (r * s)**0.5 / count[path]
    score = [fused[path] for _, path, _ in found]
    threshold = np.std(score)
    chosen = [i for i, own in enumerate(score) if own >= threshold]
    kept, depth = list(range(len(found))), 0
    while not (depth and found[chosen[0]][1][depth - 1] == "article"):
        best = _inner_container(found, score, kept, chosen, depth)
        if best is None:
            # containers without a selected block, before the first or after the last one, are around the text
            held = {found[i][0][depth] for i in chosen if len(found[i][0]) > depth}
            kept = [i for i in kept if chosen[0] <= i <= chosen[-1] or len(found[i][0]) <= depth
                    or found[i][0][depth] in held or found[i][1][depth] not in CONTAINERS
                    or not set(HEADINGS).isdisjoint(found[i][1])]
            break
        kept, chosen = ([i for i in own if found[i][0][depth:depth + 1] == (best,)] for own in (kept, chosen))
        depth += 1
    return "\n".join(found[i][2] for i in kept)


def _inner_container(found: list, score: list[float], kept: list[int], chosen: list[int], depth: int) -> int | None:
    """The element at ``depth`` that has the whole text of the ``kept`` blocks, if one has."""
    inside = defaultdict(float)
    for i in chosen:
        numbers, tags, line = found[i]
        if len(tags) > depth and tags[depth] in CONTAINERS:
            inside[numbers[depth]] += score[i] * len(line)
    best = max(inside, key=inside.get, default=None)
    if best is None:
        return None
    within = [i for i in kept if found[i][0][depth:depth + 1] == (best,)]
    beside = [i for i in chosen if found[i][0][depth:depth + 1] != (best,)]
    if beside:  # prose outside the page's only article is about it, not of it
        articles = {i for i in chosen if "article" in found[i][1]}
        total = sum(score[i] * len(found[i][2]) for i in chosen)
        if not articles or not articles.isdisjoint(beside) or inside[best] < HOLDS * total:
            return None
    # a heading beside this container is the text's own, unless one as high is inside
    highest = min((HEADINGS.index(t) for i in within for t in found[i][1] if t in HEADINGS), default=len(HEADINGS))
    before = (t for i in kept if i < within[0] for t in found[i][1][depth:] if t in HEADINGS)
    return None if any(HEADINGS.index(t) < highest for t in before) else best


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py()) for p in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text. Repeated rows each give a row;
    other columns are ignored; an empty table gives an empty result.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{sf_dir.rstrip('/')}/pages.parquet"))
