"""The main text of web pages, by tag-path ratios.

Text that belongs to an article stands under few tag paths, in long runs with
punctuation; menus and links stand under others, in short ones.  For each
root-to-leaf tag path of a page, text length and punctuation marks per text
node are taken, smoothed over neighbouring nodes and multiplied.  The nodes
above a threshold are the article's, and point to the elements that hold it.
Their text is returned whole, with the headings above it and what stands
between them, but for link lists there and parts marked as something else.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rdfloom.llm.tables import table, with_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|xmp)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<(?:/?[a-z][^>]*)(?:>|\Z)", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
                    " strong sub sup time tt u var wbr".split())
_ARTICLES = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_HOLDERS = frozenset("html body main article section div td table center".split())
#: Elements and roles beside an article.  Those of the second kind may also stand around a whole page.
_OTHER = frozenset("head nav footer button menu object video audio canvas".split())
_OTHER_OR_PAGE = frozenset("aside form dialog header".split())
_OTHER_ROLES = frozenset("navigation contentinfo search alert menu".split())
_OTHER_OR_PAGE_ROLES = frozenset("banner complementary dialog form".split())
#: Words in a class or id that mark reader comments; adverts, menus and requests; and places on a page.
_COMMENTS = "comments?|replies|respond|disqus"
_REQUESTS = (
    "ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|nav[a-z]*|menu|breadcrumbs?|related|share|sharing|social|cookies?|consent|gdpr|newsletter"
    "|subscribe|signup|login|footer|pagination|pager|toolbar|skip")
_PLACES = "banner|sidebar|side|widgets?|notice|popup|modal|masthead"
#: Words that leave the meaning of those beside them: "main-menu" is a menu, "has-sidebar" no sidebar.
_PLAIN = (
    "site|page|main|global|primary|secondary|top|bottom|left|right|upper|lower|inner|outer|mobile|desktop|header|box|bar|area|block|section|list"
    "|container|wrapper|wrap|holder|panel|items?|group|row|col|column|links?|icons?|buttons?|btns?|form|title|text|message|overlay|slot|unit|zone"
    "|thread|posts?|articles?|entry|blog|wp|js|[0-9]+")
_OTHER_NAMES = re.compile(
    rf"(?<!\S)(?:(?:{_PLAIN})[_-]+)*(?:{_COMMENTS}|{_REQUESTS}|{_PLACES})(?:[_-]+(?:{_COMMENTS}|{_REQUESTS}|{_PLACES}|{_PLAIN}))*(?!\S)", re.I)
_COMMENTS_NAME, _REQUESTS_NAME = (re.compile(rf"(?<![a-z0-9])(?:{x})(?![a-z0-9])", re.I) for x in (_COMMENTS, _REQUESTS))
#: Words that tell what an element is whatever stands beside them ("cookie-law-info-bar"), unless a word of the third kind does ("has-comments").
_TELL_COMMENTS = re.compile(r"comment(?!ary|aries|at)[a-z]*|kommentare?|comentarios?|disqus", re.I)
_TELL_REQUESTS = re.compile(r"ads?|adsby[a-z]*|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|newsletter|subscribe|notifications?", re.I)
_STATES = frozenset("has have no not with without and is are show hide open closed enabled disabled allow".split())
_HUMP = re.compile("(?<=[a-z])(?=[A-Z])")
#: Share of a page's text from which an element is taken to stand around the page.
_MOST = 2 / 3
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Start tags that end an open element of the same row.
_ENDS = {t: {t} for t in ("li", "option", "tr", "td", "th")} | {"dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
#: Elements in which a start tag leaves the paragraph, or the row, around them open.
_AROUND_P = _HOLDERS | {"li", "td", "blockquote"}
_LISTS = frozenset(("ul", "ol", "dl", "table", "select"))
_PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")
#: Score of a path with plain sentences.  It is enough, however long the other texts of a page are.
_SENTENCES = 150


class Node(NamedTuple):
    """A piece of text, with the numbers of its block and innermost element."""

    block: int
    element: int
    text: str


class Mark(IntEnum):
    """What an element says of itself, by its name and attributes."""

    NONE = 0
    OTHER_OR_PAGE = 1
    OTHER = 2
    COMMENTS = 3


def _mark(name: str, attributes: str, in_article: bool) -> Mark:
    found = Mark.OTHER if name in _OTHER else Mark.OTHER_OR_PAGE if name in _OTHER_OR_PAGE and not (name == "header" and in_article) else Mark.NONE
    if not attributes.strip():
        return found
    values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    role = values.get("role", "").lower()
    if role in _OTHER_ROLES:
        found = max(found, Mark.OTHER)
    hidden = values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")) or re.search(r"(?:^|\s)hidden(?=$|\s|/)", attributes)
    if hidden or role in _OTHER_OR_PAGE_ROLES:
        found = max(found, Mark.OTHER_OR_PAGE)
    if name not in ("html", "body", "main"):
        said = max(map(_named, _HUMP.sub("-", f"{values.get('class', '')} {values.get('id', '')}").split()), default=Mark.NONE)
        # A comment may be an article of its own; other names of an article say where it stands.
        found = max(found, said if name != "article" or said == Mark.COMMENTS else Mark.NONE)
    return found


def _named(name: str) -> Mark:
    """What a class or id says of its element."""
    if _OTHER_NAMES.fullmatch(name):
        return Mark.COMMENTS if _COMMENTS_NAME.search(name) else Mark.OTHER if _REQUESTS_NAME.search(name) else Mark.OTHER_OR_PAGE
    parts = re.split("[_-]+", name)
    if not _STATES.isdisjoint(x.lower() for x in parts):
        return Mark.NONE
    if any(map(_TELL_COMMENTS.fullmatch, parts)):
        return Mark.COMMENTS
    return Mark.OTHER_OR_PAGE if any(map(_TELL_REQUESTS.fullmatch, parts)) else Mark.NONE


class Tree:
    """The elements of a page, numbered in page order, each with the number of the one around it.

    What depends on the elements around one is passed down when it is added, so
    that deeply nested pages take no longer than others of their length.
    """

    def __init__(self) -> None:
        self._paths: dict[tuple[int, str], int] = {}
        self.names, self.parent, self.path = ["html"], [0], [0]
        self.mark, self.marks, self.worst = [Mark.NONE], [0], [Mark.NONE]
        self.link, self.heading = [False], [False]
        self.holder: list[int] = [0]
        self.article: list[int | None] = [None]

    def add(self, name: str, parent: int, mark: Mark) -> int:
        """Add an element and return its number."""
        i = len(self.names)
        self.names.append(name)
        self.parent.append(parent)
        self.path.append(self._paths.setdefault((self.path[parent], name), len(self._paths) + 1))
        self.mark.append(mark)
        self.marks.append(self.marks[parent] + (mark != Mark.NONE))
        self.worst.append(max(self.worst[parent], mark))
        self.link.append(self.link[parent] or name == "a")
        self.heading.append(self.heading[parent] or name in _HEADINGS)
        self.holder.append(i if name in _HOLDERS else self.holder[parent])
        self.article.append(i if self.article[parent] is None and name in _ARTICLES else self.article[parent])
        return i

    def around(self, i: int) -> list[int]:
        """An element and all those around it."""
        found = [i]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found

    def totals(self, nodes: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of ``(element, number)`` over all that it holds."""
        total = [0] * len(self.names)
        for i, n in nodes:
            total[i] += n
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total

    def last(self) -> list[int]:
        """For each element, the last one inside it (itself if there is none)."""
        last = list(range(len(self.names)))
        for i in range(len(last) - 1, 0, -1):
            last[self.parent[i]] = max(last[self.parent[i]], last[i])
        return last


def _without_others(nodes: list[Node], tree: Tree) -> list[Node]:
    """The nodes outside of marked elements, but for those elements that hold the page's article."""
    lengths = [(x.element, len(x.text.strip())) for x in nodes if not tree.link[x.element]]
    size = tree.totals(lengths)
    free = sum(n for i, n in lengths if tree.worst[i] == Mark.NONE)
    total = sum(n for i, n in lengths if tree.worst[i] <= Mark.OTHER_OR_PAGE)
    held = {i for i, m in enumerate(tree.mark) if m == Mark.OTHER_OR_PAGE and size[i] and size[i] >= _MOST * total}
    # The article with the fewest marks around it, and of those the longest; cards of other articles have more or are short.
    articles = [i for i, name in enumerate(tree.names) if name in _ARTICLES and size[i] and tree.worst[i] != Mark.COMMENTS]
    if articles:
        first = min(articles, key=lambda i: (tree.names[i] != "main", tree.marks[i], -size[i]))
        if tree.names[first] == "main" or size[first] >= free:
            held.update(tree.around(first))
    other = [False] * len(tree.names)
    for i in range(1, len(other)):
        other[i] = other[tree.parent[i]] or (tree.mark[i] != Mark.NONE and i not in held)
    return [x for x in nodes if not other[x.element]]


class _Open:
    """The elements that are open at a place of the page, and where each name stands among them."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.push("html", 0)

    def push(self, name: str, element: int) -> None:
        self.places[name].append(len(self.stack))
        self.stack.append((name, element))

    def pop(self) -> None:
        self.places[self.stack.pop()[0]].pop()

    def _innermost(self, names: Iterable[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=0)

    def close(self, names: Iterable[str], within: Iterable[str] = ()) -> None:
        """End the innermost element of these names, unless one of ``within`` is open inside it."""
        place = self._innermost(names)
        if place > self._innermost(within):
            while len(self.stack) > place:
                self.pop()


def text_nodes(page: str) -> tuple[list[Node], Tree]:
    """Text outside of menus and the like, in page order, and all elements."""
    nodes: list[Node] = []
    tree = Tree()
    now = _Open()
    block = at = 0

    def add(raw: str) -> None:
        if raw:
            nodes.append(Node(block, now.stack[-1][1], html.unescape(raw)))

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name not in _INLINE:
            block += 1
        if token[2]:
            now.close([name])
        elif name in ("html", "body") and now.places[name]:
            continue
        elif name not in _VOID:
            if now.stack[-1][0] == "head":
                now.pop()
            if name not in _INLINE:
                now.close(["p"], _AROUND_P)
            if name in _ENDS:
                now.close(_ENDS[name], _LISTS)
            if token[4].endswith("/") and name not in _HOLDERS and name != "p":
                continue
            parent = now.stack[-1][1]
            now.push(name, tree.add(name, parent, _mark(name, token[4], tree.article[parent] is not None)))
    add(page[at:])
    return _without_others(nodes, tree), tree


def path_scores(nodes: list[Node], tree: Tree) -> np.ndarray:
    """The fused, smoothed length and punctuation ratio of each node's tag path."""
    paths = np.array([tree.path[x.element] for x in nodes])
    size = np.array([(len(x.text.strip()), len(_PUNCTUATION.findall(x.text))) for x in nodes], float)
    number = np.maximum(np.bincount(paths), 1)
    ratios = np.stack([(np.bincount(paths, size[:, i]) / number)[paths] for i in (0, 1)], 1)
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    weight = np.convolve(np.ones(len(nodes)), kernel)[2:-2]
    length, marks = (np.convolve(ratios[:, i], kernel)[2:-2] / weight for i in (0, 1))
    return length * (1 + marks)


def _article(nodes: list[Node], tree: Tree, chosen: list[Node]) -> list[Node]:
    """All nodes of the article that the ``chosen`` ones belong to."""
    held, last = tree.totals((x.element, len(x.text)) for x in chosen), tree.last()
    # The innermost element with nearly all chosen text is whole in any case; an article around it counts instead.
    core = max(i for i, n in enumerate(held) if tree.names[i] in _HOLDERS and n >= 0.8 * held[0])
    outer, around = set(tree.around(core)), tree.article[core]
    inside, blocks = bytearray(len(held)), set()

    def keep(i: int) -> None:
        inside[i:last[i] + 1] = b"\1" * (last[i] + 1 - i)

    keep(core if around is None else around)
    for x in chosen:
        article = tree.article[x.element]
        if not inside[x.element] and (around is None or article is not None):
            holder = tree.holder[x.element] if article is None else article
            if holder in outer:
                blocks.add(x.block)
            else:
                keep(holder)
    kept = [x.block in blocks or bool(inside[x.element]) for x in nodes]
    first, end = kept.index(True), len(kept) - kept[::-1].index(True)

    # Headings that share an element with the article, or the nearest one if it starts without any.
    above = [i for i in range(first) if tree.heading[nodes[i].element] and nodes[i].text.strip()]
    beside = [i for i in above if (h := tree.holder[nodes[i].element]) <= nodes[first].element <= last[h]]
    start = next(i for i, x in enumerate(nodes) if x is chosen[0])
    if not beside and not any(tree.heading[x.element] for x in nodes[first:start + 1]):
        beside = above[-1:]
    first = min([first, *beside])
    links: dict[int, int] = defaultdict(int)
    for x in nodes[first:end]:
        links[x.block] += len(x.text.strip()) * (1 if tree.link[x.element] and not tree.heading[x.element] else -1)
    return [x for x, k in zip(nodes[first:end], kept[first:end], strict=True) if k or links[x.block] <= 0]


def main_text(page: str) -> str:
    """The article of a page: blocks joined by one space, white space inside them made one space."""
    nodes, tree = text_nodes(page)
    nodes = [x for x in nodes if x.text]
    full = [x for x in nodes if x.text.strip()]
    if not full:
        return ""
    scores = path_scores(full, tree)
    least = min(scores.mean() / 2, _SENTENCES)
    chosen = [x for x, s in zip(full, scores, strict=True) if s >= least]
    blocks: dict[int, list[str]] = defaultdict(list)
    for x in _article(nodes, tree, chosen):
        blocks[x.block].append(x.text)
    return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page in ``column``.

    It is empty for a null or empty page and for one without an article.  Every
    row gives one row, repeated ones too; a column named ``text`` is replaced.
    """
    return with_columns(pages, {"text": _main_text(column)})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters, for every page."""
    found = extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
