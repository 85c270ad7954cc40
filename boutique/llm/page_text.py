"""Main text of web pages by block rules in two passes.

The first pass judges each block of text by its length, its share of links and its share of common
words, within the limits that the page's own markup sets.  Blocks that stay undecided then take the
label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.common_words import COMMON_WORDS
from boutique.llm.tables import read

# A block is content with at least this share of common words and this many words, boilerplate with
# more than this share of its characters in links.
MIN_COMMON_SHARE = 0.2
MIN_WORDS = 12
MAX_LINK_SHARE = 0.5

# Elements whose text is no part of an article.
_UNSEEN = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "textarea", "annotation"}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_ASIDE = {"nav", "footer", "aside", "header", "menu", "dialog", "button", "select"}
_ARTICLE = {"article", "main"}
# Elements that hold the whole page, whatever they are named.
_WHOLE = {"html", "body"}
# Words in a class, id or role that name such a part of a page.  A name like "has-sidebar" tells what stands inside.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?=$|[\s_-])"
)
# On these elements an id is an anchor, often made from a heading such as "Related work".
_ANCHORED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "section", "li", "figure", "table"}
# Names of parts that hold articles other than the page's own.  Other names don't count for an element around an article.
_OTHER_ARTICLES = re.compile(r"(?:^|\s)(?:comments?|disqus|related|sponsored)(?:[_-](?:area|articles|content|list|posts|section|wrapper))?(?=$|\s)")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Words; in scripts without spaces, two characters count as one.
_WORDS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]{2}|[^\s\u3040-\u30ff\u3400-\u9fff]+")
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
    "mtext", "munder", "munderover", "annotation", "semantics", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # A quote that doesn't start a value hides no ">".
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.DOTALL,
)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}


class Block(NamedTuple):
    """A run of text between block elements: its text, characters in links, and the part of the page it stands in."""

    text: str
    linked: int
    aside: bool
    article: int


def _is_long(block: Block) -> bool:
    return block.linked <= MAX_LINK_SHARE * len(block.text) and len(_WORDS.findall(block.text)) >= MIN_WORDS


def _part_names(element: str, attributes: str) -> list[str]:
    """Names that may tell which part of a page an element is."""
    names = [(kind.lower(), "".join(values).lower()) for kind, *values in _NAMES.findall(attributes)]
    return [name for kind, name in names if kind != "id" or element not in _ANCHORED or _OTHER_ARTICLES.fullmatch(name)]


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order.  `article` numbers the article or main element around a block (0: none)."""
    found: list[Block] = []
    parts: list[str] = []
    linked_parts: list[str] = []
    open_elements: list[tuple[str, str]] = []
    unseen = aside = links = articles = 0
    inside: list[int] = []
    # Forms, and elements that only their names make an aside: those now open, the one around each block, and those around an article.
    named: list[int] = []
    named_around: list[int] = []
    around_article: set[int] = set()
    n_named = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text and not unseen:
            linked = len(" ".join(unescape(" ".join(linked_parts)).split()))
            found.append(Block(text, linked, aside > 0, inside[-1] if inside else 0))
            named_around.append(named[-1] if named else 0)
        parts.clear()
        linked_parts.clear()

    position, end = 0, len(html)
    while position < end:
        tag = _MARKUP.search(html, position)
        text = html[position : tag.start() if tag else end]
        if text and not unseen:
            parts.append(text)
            if links:
                linked_parts.append(text)
        if not tag:
            break
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            if name == "br":
                parts.append(" ")
                continue
            close_block()
        if tag[1]:
            if not any(name == element for element, _ in open_elements):
                continue
            while open_elements:
                element, kind = open_elements.pop()
                unseen -= kind == "unseen"
                aside -= kind == "aside"
                links -= element == "a"
                if kind == "article":
                    inside.pop()
                elif kind == "named":
                    named.pop()
                if element == name:
                    break
        elif name not in _VOID and not tag[3].endswith("/"):
            if open_elements and open_elements[-1][0] == "head" and name not in _IN_HEAD:
                # The end tag of the head may be left out.
                open_elements.pop()
                unseen -= 1
            if name in _UNSEEN:
                kind = "unseen"
            elif name in _ARTICLE:
                kind = "article"
                articles += 1
                inside.append(articles)
                for element in reversed(named):
                    if element in around_article:
                        break
                    around_article.add(element)
            elif name in _ASIDE:
                kind = "aside"
            elif name == "form" or (
                tag[3] and name not in _WHOLE and any(map(_ASIDE_NAMES.search, _part_names(name, tag[3])))
            ):
                kind = "aside" if any(map(_OTHER_ARTICLES.search, _part_names(name, tag[3]))) else "named"
                if kind == "named":
                    n_named += 1
                    named.append(n_named)
            elif name in _INLINE and name != "a":
                continue
            elif name in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                kind = ""
                if open_elements and open_elements[-1][0] == name:
                    unclosed = open_elements.pop()[1]
                    aside -= unclosed == "aside"
                    if unclosed == "named":
                        named.pop()
            else:
                kind = ""
            open_elements.append((name, kind))
            unseen += kind == "unseen"
            aside += kind == "aside"
            links += name == "a"
            if name in _RAW_END:
                raw_end = _RAW_END[name].search(html, position)
                position = raw_end.start() if raw_end else end
    close_block()
    if named_around and not articles:
        # Some sites put the whole page into one form.  Where no other text is long, the largest such part is the main one.
        sizes = Counter({0: 0})
        for block, element in zip(found, named_around, strict=True):
            if not block.aside and _is_long(block):
                sizes[element] += len(block.text)
        if not sizes[0]:
            around_article.add(max(sizes, key=sizes.__getitem__))
    # An element around an article has only such elements around it, so the innermost one decides.
    return [
        block._replace(aside=block.aside or (element > 0 and element not in around_article))
        for block, element in zip(found, named_around, strict=True)
    ]


def _first_pass(block: Block) -> bool | None:
    """True: content, False: boilerplate, None: undecided."""
    if block.aside or block.linked > MAX_LINK_SHARE * len(block.text):
        return False
    words = block.text.lower().split()
    common = sum(word.strip(".,;:!?") in COMMON_WORDS for word in words)
    if len(words) >= MIN_WORDS and common >= MIN_COMMON_SHARE * len(words):
        return True
    return None


def content_blocks(found: list[Block]) -> list[bool]:
    """Which blocks are content.

    An undecided block outside articles inherits from the nearest decided blocks before and after it
    there; content wins if they differ.  Without such neighbours it is content if the page has no
    article.  An undecided block in an article is content, unless the article is a teaser: links and no
    content of its own, on a page with content outside articles.  Boilerplate that the markup names,
    such as a menu, is no neighbour.  On a page whose language has no listed common words, long blocks
    outside articles are content if they hold more text than any article there is.
    """
    has_article = any(block.article for block in found)
    labels = [_first_pass(block) for block in found]
    if not any(labels):
        long = [i for i, block in enumerate(found) if labels[i] is None and not block.article and _is_long(block)]
        sizes: dict[int, int] = {}
        for block in found:
            sizes[block.article] = sizes.get(block.article, 0) + len(block.text) - block.linked
        if sum(len(found[i].text) for i in long) > max((size for article, size in sizes.items() if article), default=0):
            for i in long:
                labels[i] = True
    near: list[list[bool]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last = None
        for i in order:
            if found[i].article or found[i].aside:
                continue
            if labels[i] is not None:
                last = labels[i]
            elif last is not None:
                near[i].append(last)
    decided = [
        label if label is not None or block.article else any(around) or (not around and not has_article)
        for label, around, block in zip(labels, near, found, strict=True)
    ]
    outside = any(label and not block.article for label, block in zip(decided, found, strict=True))
    filled = {block.article for label, block in zip(labels, found, strict=True) if label}
    linked = {block.article for label, block in zip(labels, found, strict=True) if label is False and not block.aside}
    teasers = linked - filled if outside else set()
    return [block.article not in teasers if label is None else label for label, block in zip(decided, found, strict=True)]


def main_text(html: str | None) -> str:
    """The page's content blocks, joined by spaces; empty if there are none."""
    found = blocks(html or "")
    return " ".join(block.text for block, keep in zip(found, content_blocks(found), strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes `page_id`, `url` and `html`; other columns are ignored.  Returns `page_id`, `url`, `text`
    and `n_chars` (its characters), a row for each row of `pages`.  A missing or empty page, or one
    without content, has an empty text.  A `header` element is left out also within an article, with a
    title that stands in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read(spark, folder, "pages"))
