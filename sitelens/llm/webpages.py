"""Main text of web pages, from the containers that the pages of a host agree on.

A page's own markup says little about which box holds its article, but the pages of one host share a
template.  So every page scores its containers and votes for the best one's path; the path that most
pages of the host chose is then read from all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices
from sitelens.session import write_stage

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template svg math iframe object select".split())
_BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end where the next of their kind starts.
_SELF_CLOSING = frozenset("p li td th tr dt dd".split())
_CONTAINERS = frozenset("article body div main section td".split())
#: Parts of a page that are never its main text.
_ASIDE_TAGS = frozenset("aside button footer form head header nav menu dialog".split())
_ASIDE_ROLES = frozenset("banner navigation complementary contentinfo search dialog alert".split())
_ASIDE_NAMES = re.compile(
    r"(^|[\s_-])(advert\w*|banner|header|masthead|notice|share|sharing|sidebar|social|subscribe|subscription|toolbar)([\s_-]|$)", re.I)
#: Names of comments, navigation, teasers and overlays: an article inside is not the page's own.
_FOREIGN_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|popup|promo\w*|recommended|related|replies|reply|respond|sponsor\w*|widgets?)([\s_-]|$)", re.I)
#: Names that tell of a layout's parts, or of the place of an article's heading, rather than of the box itself.
_OTHER_NAMES = re.compile(r"(?<![\w-])(?:(?:has|with|without|no)[_-][\w-]+|(?:article|content|entry|page|post|story)[_-]*header)(?![\w-])", re.I)
#: Names that an article's own sections have too, as do all ids: they count inside an article only if the box is built like an aside.
_TOPICS = re.compile(r"(?<![\w-])(?:[\w]+-)*(?:discussion|menu|navigation|recommended|related|replies|reply|respond)(?:-[\w]+)*(?![\w-])", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENT = re.compile(r"\.(?:[\w.-]*[._-])?(?:author|comment|message|reply|user)[\w-]*[^/]*$")
#: How firmly a box is marked: by a topic's name, by a loose sign, by a name of something foreign, or by what it is.
_TOPIC, _LOOSE, _FOREIGN, _FIRM = 1, 2, 3, 4
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|([^\s=/>\"']+)")


@dataclass
class Box:
    """An element with its generalised path: tags and classes from the root, without numbers."""

    tag: str
    path: str
    mark: int  #: how firmly it or a box around it is marked as no main text; 0 if not
    open_at: int  #: number of blocks read before it
    close_at: int = -1
    parent: int = -1

    @property
    def aside(self) -> bool:
        return self.mark > 0


@dataclass
class Page:
    """Text blocks in page order, each with its box and its characters of link text, and all boxes."""

    blocks: list[tuple[int, str, int]] = field(default_factory=list)
    boxes: list[Box] = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    return {(m[1] or m[5]).lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _mark(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    if attributes.get("role", "").lower() in _ASIDE_ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return _FIRM
    if re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I):
        return _FIRM
    if tag in _ASIDE_TAGS and tag not in ("form", "header"):
        return _FIRM
    if tag == "header" and in_article:
        return 0
    if in_article and tag in _HEADINGS:
        return 0
    classes = _OTHER_NAMES.sub("", attributes.get("class", ""))
    names = f"{classes} {_OTHER_NAMES.sub('', attributes.get('id', ''))}"
    if in_article and tag not in ("article", "form", "main"):
        if not (_FOREIGN_NAMES.search(names) or _ASIDE_NAMES.search(names)):
            return 0
        names = _TOPICS.sub("", classes)
        if not (_FOREIGN_NAMES.search(names) or _ASIDE_NAMES.search(names)):
            return _TOPIC
    if tag not in ("html", "body", "article", "main"):
        if _FOREIGN_NAMES.search(names):
            return _FOREIGN
        if _ASIDE_NAMES.search(names):
            return _LOOSE
    return _LOOSE if tag in ("form", "header") else 0


def _settle_marks(page: Page) -> None:
    """Pass marks on to the boxes inside, except where the page's main text shows them to be wrong.

    A loosely marked box with most of the page's running text is no aside, nor is one with a foreign name that
    holds the page's heading too.  An article inside a loosely marked box stands for itself.  A part of an
    article that is named like an aside is one if it holds comments or a form or is mostly links.
    """
    for i, box in enumerate(page.boxes):
        if box.mark == _TOPIC:
            inside = [b for b in page.boxes[i + 1 :] if b.open_at < box.close_at and b.path.startswith(box.path + "/")]
            texts = page.blocks[box.open_at : box.close_at]
            links = 2 * sum(linked for _, _, linked in texts) > sum(len(text) for _, text, _ in texts)
            box.mark = _FOREIGN if links or any(b.tag == "form" or _COMMENT.search(b.path) for b in inside) else 0
    running, leads = [0] * len(page.boxes), [b.tag in ("h1", "main") for b in page.boxes]
    for i, text, linked in page.blocks:
        running[i] += max(0, len(text) - 2 * linked)
    for i in range(len(page.boxes) - 1, 0, -1):
        running[page.boxes[i].parent] += running[i]
        leads[page.boxes[i].parent] |= leads[i]
    for i, box in enumerate(page.boxes[1:], 1):
        if 2 * running[i] > running[0] and (box.mark == _LOOSE or (box.mark == _FOREIGN and leads[i])):
            box.mark = 0
        around = page.boxes[box.parent].mark
        if not (around == _LOOSE and box.tag in ("article", "main") and running[i]):
            box.mark = max(box.mark, around)


def read_page(html: str) -> Page:
    """Split a page into text blocks and boxes; elements left open end with their parent.

    A header inside an article holds its heading and counts as part of it.
    """
    page, stack, words, link, linked = Page(), [], [], 0, 0
    page.boxes.append(Box("html", "", 0, 0))
    stack.append(0)

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            page.blocks.append((stack[-1], text, min(linked, len(text))))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            words.append(text)
            if link:
                linked += len(text)

    at = 0
    while m := _TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0].startswith("<![CDATA["):
                add(m[0][9:-3])
            continue
        if m[1]:
            if tag == "a":
                link = max(0, link - 1)
            elif tag in _BLOCKS:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if page.boxes[stack[d]].tag == tag), 0)
                end_block()
                while depth and len(stack) > depth:
                    page.boxes[stack.pop()].close_at = len(page.blocks)
        elif tag in _RAW and not m[3].endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag == "br":
            words.append(" ")
        elif tag == "a":
            link += 1
        elif tag in _BLOCKS and tag not in _VOID:
            end_block()
            if tag in _SELF_CLOSING and page.boxes[stack[-1]].tag == tag:
                page.boxes[stack.pop()].close_at = len(page.blocks)
            if tag in _SELF_CLOSING and tag != "td" and not m[3]:
                continue  # a plain paragraph or entry needs no box of its own
            attributes, parent = _attributes(m[3]) if m[3] else {}, page.boxes[stack[-1]]
            names = " ".join(sorted(re.sub(r"\d+", "#", x) for x in attributes.get("class", "").lower().split()))
            mark = _mark(tag, attributes, any(page.boxes[i].tag in ("article", "main") for i in stack))
            page.boxes.append(Box(tag, f"{parent.path}/{tag}{'.' + names if names else ''}", mark, len(page.blocks), parent=stack[-1]))
            stack.append(len(page.boxes) - 1)
        elif tag == "hr":
            end_block()
    add(html[at:] if "<" not in html[at:] else html[at : html.rindex("<")] if ">" not in html[html.rindex("<") :] else html[at:])
    end_block()
    for i in stack:
        page.boxes[i].close_at = len(page.blocks)
    _settle_marks(page)
    return page


def best_container(page: Page) -> str | None:
    """Path of the container with the most running text for its links, the innermost one where they tie."""
    own = [0.0] * len(page.boxes)
    for i, text, linked in page.blocks:
        if not page.boxes[i].aside:
            own[i] += len(text) - 2 * linked
    total = own[:]
    for i in range(len(page.boxes) - 1, 0, -1):
        total[page.boxes[i].parent] += total[i]
    choices = [(total[i] * (1.2 if b.tag in ("article", "main") else 1.0), i, b.path) for i, b in enumerate(page.boxes) if b.tag in _CONTAINERS and not b.aside and total[i] > 0]
    return max(choices)[2] if choices else None


def text_at(page: Page, path: str | None) -> str:
    """The blocks inside the boxes of a path; of the page's own best container where it has no such box."""
    chosen = [b for b in page.boxes if b.path == path and not b.aside]
    if not chosen or not any(b.close_at > b.open_at for b in chosen):
        own = best_container(page)
        chosen = [b for b in page.boxes if b.path == own and not b.aside]
    kept = {k for b in chosen for k in range(b.open_at, b.close_at)}
    return "\n\n".join(text for k, (i, text, _) in enumerate(page.blocks) if k in kept and not page.boxes[i].aside)


def host_of(url: str) -> F.Column:
    """Lower-case host of a web address, without its leading ``www.``."""
    return F.regexp_replace(F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), r"^www\.", "")


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: (id, url, text).

    Votes are counted per host and path, so a host's pages never meet in one task.  Null, empty and
    wordless pages give an empty text; pages without a host vote together.
    """

    @F.arrow_udf("string")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            yield pa.array([best_container(read_page(x)) for part in text_slices(htmls) for x in part], pa.string())

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, paths in batches:
            texts = (x for part in text_slices(htmls) for x in part)
            yield pa.array([text_at(read_page(x), path) for x, path in zip(texts, paths.to_pylist())], pa.string())

    slim = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(url_col).alias("host"))
    votes = slim.select("host", vote("html").alias("path")).where(F.col("path").isNotNull()).groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    winners = write_stage(winners, pages.sparkSession, "host_paths")  # a table of known size is sent to the pages while it is small
    return slim.join(winners, "host", "left").select("id", "url", extract("html", "path").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, root, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
