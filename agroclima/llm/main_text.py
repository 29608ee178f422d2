"""Main text of web pages by tag-path ratios.

Every block of text hangs at the end of a path of tags from the root. Blocks of an article
share few paths and are long and punctuated; menus and notices have paths of their own and
are not. So the text outside links and the punctuation are averaged per path and fused into
one ratio. Ratios are smoothed over the tree, so that a title or a short line takes part in
what stands around it. Elements that say by tag, role, class or id that they are something
else, such as a menu, lower the ratios of all inside them. Blocks whose ratio comes near the
page's highest are the main text: what a whole page has in common, a form around it or a
class that mentions a sidebar, therefore changes nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Blocks are main text from this share of the page's highest ratio on.
NEAR = 0.4
#: What a block has at least of the mean ratio around it.
KIN = 0.6
#: Ratios are multiplied by these: inside elements that are something else, or may be, and
#: outside the article of a page that marks one.
OTHER, DOUBTFUL, OUTSIDE = 0.1, 0.8, 0.1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|$)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、]")

#: Elements whose content is not markup, and those that hold nothing to read.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
NOT_TEXT = RAW | {"button", "canvas", "datalist", "head", "noscript", "object", "select", "svg", "template"}
#: Elements beside the article, or of no concern to it inside.
OTHER_ELEMENTS = {"aside", "dialog", "footer", "form", "menu", "nav"}
#: Words of a class, id or role that mark menus, notices, adverts, comments and the like.
NOISE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "pagination", "popup", "replies", "respond", "sidebar",
    "signup", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Words that do so when they stand alone, and else may name what a text is about.
DOUBTFUL_NOISE = {"notice", "promo", "promotion", "related", "search", "share", "sharing", "social", "widget"}
ARTICLES = ("article", "main")
#: Elements that belong to the element around them.
PARTS = {
    "blockquote", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "li", "ol",
    "p", "pre", "ul",
}
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Elements that end where the next one of a kind begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


@dataclass
class Element:
    tag: str
    #: The tag, with the class of what may stand for different things.
    name: str
    number: int
    #: What this element and those around it multiply ratios by; 0 if there is nothing to read.
    weight: float


@dataclass
class Block:
    """Text between two block boundaries, and the elements around it."""

    inside: tuple[int, ...]
    tags: tuple[str, ...]
    path: str
    weight: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _weight(tag: str, attributes: str, in_article: bool) -> float:
    """What an element multiplies the ratios inside it by."""
    if tag in NOT_TEXT:
        return 0.0
    weight = OTHER if tag in OTHER_ELEMENTS or tag == "header" and not in_article else 1.0
    for name, value in _NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return 0.0
        if name in ("class", "id", "role"):
            for words in map(_WORD.findall, value.split()):
                if tag in ARTICLES and not in_article and not NOISE.issuperset(words):
                    continue  # what the page's article is about, or offers
                if NOISE.intersection(words) or words and DOUBTFUL_NOISE.issuperset(words):
                    weight = min(weight, OTHER)
                elif DOUBTFUL_NOISE.intersection(words):
                    weight = min(weight, DOUBTFUL)
    return weight


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text in page order.

    Missing and stray end tags are tolerated the way browsers do it, roughly.
    """
    found: list[Block] = []
    open_: list[Element] = []
    current: Block | None = None
    links, number, at = 0, 0, 0

    def add(text: str) -> None:
        nonlocal current
        weight = open_[-1].weight if open_ else 1.0
        if not text or not weight:
            return
        if current is None:
            current = Block(
                tuple(e.number for e in open_), tuple(e.tag for e in open_), "/".join(e.name for e in open_), weight
            )
            found.append(current)
        current.parts.append(text)
        if links:
            current.linked += len(text)

    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag, end = token[2].lower(), token[1] == "/"
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if end else 1
            continue
        current, links = None, 0
        if tag in VOID:
            continue
        if end:
            if any(e.tag == tag for e in open_):
                while open_.pop().tag != tag:
                    pass
            continue
        while open_ and (open_[-1].tag == "p" or open_[-1].tag in ENDED_BY.get(tag, ())):
            open_.pop()
        number += 1
        weight = _weight(tag, token[3] or "", any(e.tag in ARTICLES for e in open_))
        weight *= open_[-1].weight if open_ else 1.0
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif not (token[3] or "").endswith("/") or tag not in ("svg", "object"):
            kind = next((v for n, v in _NAMES.findall(token[3] or "") if n.lower() == "class"), "") if tag not in PARTS else ""
            open_.append(Element(tag, f"{tag} {kind}", number, weight))
    add(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in found if b.text]


def path_ratios(page: list[Block]) -> np.ndarray:
    """The ratio of each block's path: mean text outside links and mean punctuation, fused."""
    count = Counter(b.path for b in page)
    length, points = Counter(), Counter()
    for b in page:
        length[b.path] += len(b.text) - min(b.linked, len(b.text))
        points[b.path] += len(_PUNCTUATION.findall(b.text)) if b.linked < len(b.text) else 0
    mean_length = np.array([length[b.path] / count[b.path] for b in page])
    # One more for all, or a text without any would count for nothing.
    mean_points = np.array([points[b.path] / count[b.path] + 1 for b in page])
    return np.sqrt(mean_length / max(mean_length.max(), 1) * mean_points / mean_points.max())


def smoothed(page: list[Block], ratio: np.ndarray) -> np.ndarray:
    """Let blocks take part in the ratio around them, and weigh what their elements say.

    Around a block is the element that its paragraph, heading or list stands in, and the
    page's article, if one is marked: the one with most text.
    """
    held, size = Counter(), Counter()
    articles: Counter = Counter()
    around = []
    # An article inside something else, such as a comment, is not the page's.
    highest = max(b.weight for b in page)
    for b, r in zip(page, ratio):
        for number, tag in zip(b.inside, b.tags):
            held[number] += r * len(b.text)
            size[number] += len(b.text)
            if tag in ARTICLES and b.weight == highest:
                articles[number] += len(b.text)
        depth = len(b.tags)
        while depth > 1 and b.tags[depth - 1] in PARTS:
            depth -= 1
        around.append(b.inside[depth - 1] if b.tags else None)
    article = max(articles, key=articles.get, default=None)
    out = np.empty(len(page))
    for i, (b, near) in enumerate(zip(page, around)):
        kin = [near, article] if article in b.inside else [near]
        out[i] = max([ratio[i], *(KIN * held[e] / size[e] for e in kin if e is not None)]) * b.weight
        if article is not None and article not in b.inside:
            out[i] *= OUTSIDE
    return out


def main_text(html: str) -> str:
    """The article of a page: blocks joined by an empty line; an empty string if none."""
    page = blocks(html)
    if not page:
        return ""
    ratio = smoothed(page, path_ratios(page))
    return "\n\n".join(b.text for b, r in zip(page, ratio) if r >= NEAR * ratio.max())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the page in ``html``, and ``n_chars``, its code points.

    All rows and columns are kept; existing columns of these names are replaced. A null or
    empty page, or one without an article, has an empty text.
    """
    pages = pages.drop("text", "n_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*batch.schema.names, "text", "n_chars"],
            )

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema]
    return pages.mapInArrow(run, ", ".join([*columns, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
