"""Main text of web pages by consensus of the pages of one host.

Pages of a host share a template, so the element that holds the article has
the same generalised path on most of them.  Every page scores its containers,
Spark adds the scores per host and path, and each page is then read again
from the path that won on its host.  A page without that path, or without a
host, uses its own best container.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|object|math|canvas|audio|video)\b"
    r"[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
         "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
         "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that leave an open head open; any other one starts the body, as does text.
HEAD_ONLY = {"base", "basefont", "bgsound", "link", "meta"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end when a sibling of the same kind starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "menu", "dl", "table"}

# Elements, roles and class or id names of everything around an article.
AROUND_TAGS = {"aside", "button", "dialog", "footer", "head", "menu", "nav"}
AROUND_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "navigation", "search"}
AROUND_WORDS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "copyright", "disclaimer", "disqus", "footer", "gdpr", "login",
    "masthead", "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay",
    "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "topbar",
    "widget"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
HEADER_WORDS = {"header", "heading"}
TITLE_WORDS = {"article", "entry", "post"}
ARTICLE_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}


class Container:
    """An element that may hold the article, with the container around it and the worth of the text in it."""

    __slots__ = ("path", "parent", "worth", "chosen")

    def __init__(self, path: str, parent: Container | None):
        self.path, self.parent, self.worth, self.chosen = path, parent, 0, False


class Frame:
    """An element that by its name belongs to the page's frame, with the unlinked text in it and in articles in it.

    ``doubt`` tells how sure the name is: 0 can't be anything else, 1 is
    overruled by an article with most of the page's text, 2 by most of the
    text outside frames of less doubt (``open_text``).
    """

    __slots__ = ("parent", "doubt", "sure", "text", "open_text", "article", "real")

    def __init__(self, parent: Frame | None, doubt: int):
        self.parent, self.doubt, self.sure = parent, doubt, doubt < 2 or parent is not None and parent.sure
        self.text = self.open_text = self.article = 0
        self.real = True

    def add(self, text: int, open_text: int, article: int) -> None:
        self.text += text
        self.open_text += open_text
        self.article += article


class Block:
    """White-space-normalised text between two block boundaries, with its innermost container."""

    __slots__ = ("text", "container", "heading", "linked")

    def __init__(self, text: str, container: Container, heading: bool, linked: int):
        self.text, self.container, self.heading, self.linked = text, container, heading, linked


def _frame_doubt(tag: str, attributes: dict, in_article: bool) -> int | None:
    """How doubtful it is that an element belongs to the page's frame (see ``Frame``); none if nothing speaks for it."""
    if tag == "head":
        return 0
    if attributes:
        if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I):
            return 0
    if tag in AROUND_TAGS or attributes.get("role", "").lower() in AROUND_ROLES:
        return 1
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}" if attributes else ""
    if tag in ("html", "body", "article", "main") and "comment" not in names:
        return None
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) if names != " " else set()
    if words & COMMENT_WORDS or AROUND_WORDS & set(names.lower().split()):
        return 1
    # An article's own header holds its title; any other header is the site's.
    if not in_article and not words & TITLE_WORDS and (tag == "header" or tag not in HEADINGS and words & HEADER_WORDS):
        return 1
    return 2 if tag == "form" or words & AROUND_WORDS else None


def _judge_frames(frames: list[Frame], page: Frame) -> None:
    """Decide which frames are real; ``page`` holds the sums of the whole page."""
    for f in reversed(frames):
        if f.parent:
            f.parent.add(f.text, f.open_text, f.article)
    for f in frames:
        if f.doubt == 1:
            overruled = f.article > 0 and 2 * f.text > page.text
        else:
            overruled = f.doubt == 2 and (2 * f.open_text > page.open_text or 2 * f.article > page.article)
        f.real = not overruled or f.parent is not None and f.parent.real


def _step(tag: str, attributes: dict) -> str:
    """Tag and classes with numbers removed, so pages of one template agree."""
    names = sorted({re.sub(r"[\d_-]+", "", c).lower() for c in attributes.get("class", "").split()} - {""})
    return ".".join([tag, *names])


def _below(path: str, step: str) -> str:
    """The path of a child; the front of a very deep path is replaced by its digest."""
    if len(path) > 500:
        path = hashlib.md5(path.encode("utf-8", "replace")).hexdigest()
    return f"{path}>{step}" if path else step


def article_blocks(page: str) -> tuple[list[Block], list[Container]]:
    """Text blocks and containers in page order, without those of menus, forms, adverts and other frame elements.

    The tags of html, head and body may be missing; every block lies in a body.
    """
    blocks: list[Block] = []
    containers: list[Container] = []
    frames: list[Frame] = []
    # Open elements: tag, innermost container, own path, innermost frame, in article, in link.
    stack: list[tuple] = [("", None, "", None, False, False)]
    # Texts since the last block boundary, each with its frame and whether it is linked; then all such runs.
    parts: list[tuple[str, Frame | None, bool]] = []
    runs: list[tuple[list, Container, bool]] = []
    whole = Frame(None, 2)

    def close_block() -> None:
        nonlocal parts
        if parts:
            runs.append((parts, stack[-1][1], any(s[0] in HEADINGS for s in stack[-3:])))
            parts = []

    def pop_to(tags: set, scopes: set) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                close_block()
                del stack[i:]
                return
            if stack[i][0] in scopes:
                return

    def open_element(tag: str, attributes: dict) -> None:
        _, container, path, frame, article, link = stack[-1]
        article = article or tag in ("article", "main")
        path = _below(path, _step(tag, attributes)) if tag in BLOCK else path
        if tag in CONTAINERS:
            container = Container(path, container)
            containers.append(container)
        if frame is None or frame.doubt:
            doubt = _frame_doubt(tag, attributes, article)
            if doubt is not None:
                frame = Frame(frame, doubt)
                frames.append(frame)
        stack.append((tag, container, path, frame, article, link or tag == "a"))

    def in_body() -> bool:
        return len(stack) > 2 and stack[2][0] == "body"

    def add_text(text: str) -> None:
        if not in_body():
            if not text.strip():
                return
            start_body({})
        _, _, _, frame, article, link = stack[-1]
        if frame and not frame.doubt:
            return
        text = html.unescape(text)
        parts.append((text, frame, link))
        if not link and not text.isspace():
            for f in (whole, frame) if frame else (whole,):
                f.add(len(text), 0 if frame and frame.sure else len(text), len(text) if article else 0)

    def start_body(attributes: dict) -> None:
        del stack[2:]
        if len(stack) == 1:
            open_element("html", {})
        open_element("body", attributes)

    end = 0
    for m in TOKEN.finditer(page):
        if m.start() > end:
            add_text(page[end:m.start()])
        end = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if m[2] or m[5]:
            if tag in BLOCK:
                close_block()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in BLOCK and tag not in BLOCK:
                    break
            continue
        if tag == "html" and len(stack) > 1 or tag in ("head", "body") and in_body():
            continue
        if tag not in HEAD_ONLY | {"html", "head", "body"} and not in_body():
            start_body({})
        if tag == "br":
            parts.append((" ", None, False))
        if tag in BLOCK:
            close_block()
            pop_to({"p"}, BLOCK - {"p"})
            if tag in SIBLINGS:
                pop_to(SIBLINGS[tag], SCOPES)
        if tag in VOID:
            continue
        attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[4] or m[7] or "")}
        if re.search(r"(?:^|\s)hidden(?:\s|/|$)", m[4] or ""):
            attributes["hidden"] = ""
        if tag == "body":
            start_body(attributes)
            continue
        if tag == "head":
            del stack[2:]
            if len(stack) == 1:
                open_element("html", {})
        open_element(tag, attributes)
    if end < len(page):
        add_text(page[end:])
    close_block()

    _judge_frames(frames, whole)
    for run, container, heading in runs:
        kept = [(text, link) for text, frame, link in run if frame is None or not frame.real]
        text = " ".join("".join([t for t, _ in kept]).split())
        if text:
            blocks.append(Block(text, container, heading, sum(len(t) for t, link in kept if link)))
    return blocks, containers


def container_scores(blocks: list[Block], containers: list[Container]) -> dict[str, float]:
    """Share of the page's unlinked text in each container, weighted by how article-like its name is."""
    held: dict[str, float] = defaultdict(float)
    for b in blocks:
        b.container.worth += max(0, len(b.text) - b.linked) * (3 if b.heading else 1)
    # Inner containers come after outer ones, so each is complete when it is added to its parent.
    for c in reversed(containers):
        held[c.path] += c.worth
        if c.parent:
            c.parent.worth += c.worth
    total = max(held.values(), default=0)
    scores = {}
    for path, worth in held.items():
        last = path.rpartition(">")[2]
        tag, *names = last.split(".")
        weight = {"article": 1.6, "main": 1.4, "body": 0.8, "section": 0.9}.get(tag, 1.0)
        if tag == "div" and any(w in n for n in names for w in ARTICLE_WORDS):
            weight = 1.3
        if total and worth >= 0.2 * total:
            scores[path] = worth / total * weight * (1 + 0.01 * min(path.count(">"), 20))
    return scores


def _inside(blocks: list[Block], containers: list[Container], path: str | None) -> list[Block]:
    """The blocks that lie in a container with this path, at any depth."""
    for c in containers:
        c.chosen = c.path == path or c.parent is not None and c.parent.chosen
    return [b for b in blocks if b.container.chosen]


def main_text(page: str | None, host_path: str | None = None) -> tuple[str, str]:
    """The article's text and the path it was read from."""
    blocks, containers = article_blocks(page or "")
    inside = _inside(blocks, containers, host_path) if host_path else []
    if not inside:
        scores = container_scores(blocks, containers)
        host_path = max(scores, key=lambda p: (scores[p], p), default=None)
        inside = _inside(blocks, containers, host_path) if host_path else blocks
    return "\n".join(b.text for b in inside), host_path or ""


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sums: dict = defaultdict(float)
        for host, page in zip(batch["host"], batch["html"]):
            for path, score in container_scores(*article_blocks(page or "")).items():
                sums[host, path] += score
        yield pd.DataFrame([(h, p, s) for (h, p), s in sums.items()], columns=["host", "path", "score"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [main_text(page, path) for page, path in zip(batch["html"], batch["path"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [t for t, _ in found],
                            "n_chars": [len(t) for t, _ in found], "main_path": [p for _, p in found]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html) with the article's text.

    Blocks are joined by a line feed and hold single spaces.  A page that is
    null, empty or has no article text gives an empty text.  Repeated rows
    stay repeated; other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html",
                        F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)).alias("host"))
    votes = (rows.where((F.col("host") != "") & F.col("html").isNotNull()).select("host", "html")
             .mapInPandas(_votes, "host string, path string, score double"))
    winners = common.stored(
        votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
        .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")), "host-paths")
    return (rows.join(common.small_side(winners), "host", "left").select("page_id", "url", "html", "path")
            .mapInPandas(_texts, "page_id bigint, url string, text string, n_chars bigint, main_path string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(common.pages(spark, data_dir))
