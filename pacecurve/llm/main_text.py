"""Main text of web pages by the ratios of their tag paths.

All text with the same path of tags from the root is judged together.  Each
path's text length and punctuation per node make its ratio; ratios are
smoothed over the container that the path stands in, fused with it, and
compared with the page's best.  Paths above the threshold are content, and so is
all else in the container that holds most of it, such as table cells.

Elements that never hold an article (menus, forms, footers) don't compete.  A
class, id or role that sounds like something else lowers the ratios inside, but
only where the region holds a small part of the page: ``with-sidebar`` around
the whole article means nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacecurve.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<[!?][^>]*(?:>|$)",
                 re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none""", re.I)
SWITCH = re.compile(r"(?<![\w-])hidden(?![\w-])(?!\s*=\s*until)", re.I)
QUOTED = re.compile(r"""(?<!hidden)\s*=\s*(?:"[^"]*"|'[^']*')|["']""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、]")

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "xmp", "noframes", "iframe"}
# Elements that never hold the article's text.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "form", "button",
         "select", "textarea", "svg", "iframe", "object", "dialog", "title", "noframes", "canvas", "datalist"}
# Elements that end the running block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "head", "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Blocks that group others; ratios are smoothed inside them.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td"}
# A new element of the first kind ends an open one of the second kind.
ENDS = {**dict.fromkeys(BLOCKS - {"li", "td", "th", "tr", "dd", "dt"}, {"p"}), "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}}
# Words in a class, id or role that make a region sound like something else, by the share of the page's content
# from which on they mean nothing.
ASIDE_WORDS = {
    **dict.fromkeys(["comment", "comments", "disqus", "reply", "replies", "respond"], 1.0),
    **dict.fromkeys(["ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored",
                     "promo", "promotion", "sidebar", "aside", "cookie", "cookies", "consent", "gdpr", "popup", "modal",
                     "newsletter", "subscribe", "subscription", "signup", "login", "menu", "nav", "navbar", "navigation",
                     "breadcrumb", "breadcrumbs", "pagination", "footer", "masthead", "topbar", "toolbar", "related",
                     "recommended", "complementary", "contentinfo"], 0.9),
    **dict.fromkeys(["side", "notice", "notification", "alert", "overlay", "share", "sharing", "social", "widget", "search"], 0.15)}
LOWERED = 0.03  # what is left of a ratio in such a region
FEW_BLOCKS = 3  # a region with fewer blocks than this needs to hold nine tenths for its names to mean nothing


class _Node:
    """An open element: its path, the paths of containers around it, and the regions it stands in.

    ``regions`` are the numbers of the containers around it, ``marks`` those of
    regions that sound like something else, with the share at which they don't.
    """

    __slots__ = ("tag", "path", "aside", "container", "regions", "marks")

    def __init__(self, tag: str, path: str, aside: bool, container: str, regions: tuple = (), marks: tuple = ()):
        self.tag, self.path, self.aside, self.container, self.regions, self.marks = tag, path, aside, container, regions, marks


def _is_aside(tag: str, attributes: str, parents: list[_Node]) -> bool:
    """Whether an element can't hold the article, or isn't shown."""
    if tag in ASIDE or tag == "header" and not any(n.tag in ("article", "main") for n in parents):
        return True
    return bool(attributes) and tag not in ("html", "body", "article", "main") and (
        bool(HIDDEN.search(attributes)) or bool(SWITCH.search(QUOTED.sub("", attributes))))


def _sounds_aside(attributes: str) -> float:
    """The share of a page up to which a region's names speak against it; 0 if they don't."""
    names = " ".join(next(filter(None, m.groups()), "") for m in ATTRIBUTE.finditer(attributes))
    return max((ASIDE_WORDS.get(w.lower(), 0) for w in TOKEN.findall(names)), default=0)


def text_blocks(html: str) -> list[tuple[_Node, str]]:
    """The page's blocks of text in order, each with the element that it stands in.

    Elements that can't hold the article are left out.  End tags that are
    missing are implied as browsers do; character references are decoded and
    white space becomes single spaces.
    """
    stack = [_Node("", "", False, "")]
    found: list[tuple[_Node, str]] = []
    running: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(running)).split())
        running.clear()
        if text:
            found.append((next(n for n in reversed(stack) if n.tag in BLOCKS or not n.tag), text))

    at, end = 0, len(html)
    while at < end:
        tag = TAG.search(html, at)
        if not stack[-1].aside:
            running.append(html[at:tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if any(n.tag == name for n in stack):
                if name in BLOCKS:
                    flush()
                while stack.pop().tag != name:
                    pass
            continue
        if name in BLOCKS:
            flush()
            over = ENDS.get(name, ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in over:
                    del stack[i:]
                    break
                if stack[i].tag in CONTAINERS or stack[i].tag in ("ul", "ol", "table", "dl"):
                    break
        if name == "br":
            running.append(" ")
        if name in VOID or tag[3].endswith("/") and name not in BLOCKS and name not in RAW:
            continue
        parent = stack[-1]
        aside = parent.aside or _is_aside(name, tag[3], stack)
        if name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = close.end() if close else end
            continue
        path = f"{parent.path}/{name}" if name in BLOCKS else parent.path
        if name in CONTAINERS and (kind := ATTRIBUTE.search(tag[3])):
            path += "." + next(filter(None, kind.groups()), "")
        against = _sounds_aside(tag[3]) if tag[3] and name not in ("html", "body", "article", "main") else 0
        stack.append(_Node(name, path, aside, path if name in CONTAINERS else parent.container,
                           (*parent.regions, (at, name)) if name in CONTAINERS else parent.regions,
                           (*parent.marks, (at, against)) if against else parent.marks))
    flush()
    return found


def main_text(html: str | None, threshold: float = 0.25) -> str:
    """Text of the blocks whose path's fused ratio reaches ``threshold`` of the page's best.

    Blocks keep their order and are joined by line feeds.  A null or empty
    page, or one without such text, gives an empty string.
    """
    blocks = text_blocks(html or "")
    length: dict[str, int] = {}
    marks: dict[str, int] = {}
    nodes: dict[str, int] = {}
    inside: dict[str, str] = {}
    for node, text in blocks:
        path = node.path
        length[path] = length.get(path, 0) + len(text)
        marks[path] = marks.get(path, 0) + len(PUNCTUATION.findall(text))
        nodes[path] = nodes.get(path, 0) + 1
        inside[path] = node.container
    ratio = {p: log1p(length[p] / nodes[p]) * (1 + log1p(marks[p] / nodes[p])) for p in length}
    weighted: dict[str, float] = {}
    weight: dict[str, int] = {}
    for p in length:
        container = inside[p]
        weighted[container] = weighted.get(container, 0.0) + ratio[p] * length[p]
        weight[container] = weight.get(container, 0) + length[p]
    smooth = {c: weighted[c] / weight[c] for c in weighted}
    for c in sorted(smooth, key=len, reverse=True):  # a section's text speaks for the article around it
        for outer in smooth:
            if outer.rpartition("/")[2].partition(".")[0] in ("article", "main", "section") and c.startswith(outer + "/"):
                smooth[outer] = max(smooth[outer], smooth[c])

    # names count against a region only if it holds a small part of the page
    held: dict[tuple, list[float]] = {}
    for node, text in blocks:
        for mark in node.marks:
            held.setdefault(mark, []).append(len(text) * ratio[node.path])
    whole = sum(weighted.values())
    named = {mark for mark, parts in held.items() if sum(parts) < (mark[1] if len(parts) >= FEW_BLOCKS else max(mark[1], 0.9)) * whole}
    fused = [(ratio[n.path] + smooth[n.container]) / 2 * (LOWERED if named.intersection(n.marks) else 1) for n, _ in blocks]
    least = threshold * max(fused, default=0.0)
    chosen = [f >= least for f in fused]

    # the innermost container with most of the content, or the article around it, is content altogether
    size: dict[tuple, int] = {}
    for (node, text), on in zip(blocks, chosen):
        for region in node.regions if on else ():
            size[region] = size.get(region, 0) + len(text)
    most = [r for r in size if 3 * size[r] >= 2 * sum(len(t) for (_, t), on in zip(blocks, chosen) if on)]
    article = max(most, default=None)
    around = next((n.regions for n, _ in blocks if article in n.regions), ())
    article = next((r for r in around if r[1] in ("article", "main") and r in most), article)
    if article and article[1] not in ("html", "body"):
        chosen = [on or article in n.regions and not named.intersection(n.marks) for (n, _), on in zip(blocks, chosen)]
    return "\n".join(text for (_, text), on in zip(blocks, chosen) if on)


def extract_main_text(pages: DataFrame, html_column: str = "html", output_column: str = "text",
                      threshold: float = 0.25) -> DataFrame:
    """Add the main text of each page as ``output_column``, in place of the html.

    Pages are handled one by one inside the scan, whole and without a
    shuffle.  All other columns and rows are kept, repeated rows included; a
    column that already has the output's name is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, output_column)]
    schema = T.StructType([pages.schema[c] for c in kept] + [T.StructField(output_column, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), threshold) for h in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, output_column])

    return pages.select(*kept, html_column).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
