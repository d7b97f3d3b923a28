"""The main text of web pages, from containers that a host's pages agree on.

A page's best container is the deepest one that holds all its text outside links
and outside furniture such as menus and adverts; links in headings and articles
count as text. The best one votes for its path of tags and classes, with
numbers taken out of the classes. Spark counts the votes per host. The winning
path is used on the pages where it holds all that text too; other pages keep
their own best container; of paths with equal votes the greatest in byte order
wins. What looks like furniture but wraps the page's article or most of its text
is opened: see :func:`wrappers`.

Defined cases: a null or empty page, or one without text, gives an empty text.
Repeated pages give a row each and vote each.
Pages without a usable address have no host and keep their own best container.
Markup that is cut off at the end of a page is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored

#: Markup, read forwards only: a tag ends at the next ``>`` outside quotes, or
#: before the next ``<`` if it is broken.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*+", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table", "tr", "tbody", "center", "blockquote"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
WRITTEN = {"article", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|header|masthead|footer|cookies?|consent|gdpr|notice|popup|modal"
    r"|newsletter|subscribe|signup|login|share|sharing|social|related|recommend\w*|comment(?:s|list|form)?|disqus|replies|widget|toolbar|pagination|pager)(?:$|[\s_-])", re.I)
#: Furniture is short where it has one of these tags or names: with most of a page in it, it is a wrapper.
SHORT = {"form", "header", "banner", "masthead", "notice", "toolbar"}
#: Words that turn a name such as ``content-sidebar-wrap`` into that of a wrapper.
WRAPPING = re.compile(r"(?:^|[_-])(?:has|with|no|content|main|page|layout|body)(?:$|[_-])", re.I)


@dataclass
class Area:
    """A page, or a part of it that looks like furniture.

    ``prose`` and ``article`` (an article or main element) include inner areas,
    ``shown`` and ``shows_article`` do not. ``certain`` areas are named after
    furniture, such as ``sidebar-right``, and not ``content-sidebar-wrap``.
    """

    start: int
    certain: bool
    prose: int = 0
    shown: int = 0
    main: bool = False
    article: bool = False
    shows_article: bool = False
    inner: list[Area] = field(default_factory=list)


@dataclass
class Node:
    """An open or closed element that can hold a page's main text.

    Its text are the page's pieces from ``begin`` to ``end``. ``text`` counts all
    characters but spaces, ``prose`` those outside links, or in links of a heading
    or an article.
    """

    outer: Node | None
    step: str
    depth: int
    begin: int
    text: int
    prose: int
    in_article: bool = False
    end: int = 0

    @property
    def path(self) -> str:
        steps, node = [], self
        while node.outer:
            steps.append(node.step)
            node = node.outer
        return ">".join(["", *reversed(steps)])

    def lies_at(self, path: str) -> bool:
        return path.endswith(">" + self.step) and path.count(">") == self.depth and self.path == path


def step(tag: str, names: str) -> str:
    classes = re.sub(r"\d+", "", names).split()
    return ".".join([tag, *sorted({c for c in classes if c.strip("-_")})[:2]])


def wrappers(page: Area) -> set[int]:
    """Where the areas start that hold a page's main text, from the outside in.

    An area is opened if it has the main element. As long as no article is shown
    outside, it is also opened if it has one or most of the page's text. Certain
    ones come last and need most of the text, with nothing else shown.
    """
    found, level, certain, shown, article = set(), page.inner, [], page.shown > 0, page.shows_article
    while level or certain:
        if level:
            certain += [a for a in level if a.certain and not a.main]
            chosen = [a for a in level if a.main or not a.certain and not article and (2 * a.prose > page.prose or a.article)]
        else:
            chosen = [a for a in certain if 2 * a.prose > page.prose and not shown]
            certain = []
        found |= {a.start for a in chosen}
        shown = shown or any(a.shown for a in chosen)
        article = article or any(a.shows_article for a in chosen)
        level = [inner for a in chosen for inner in a.inner]
    return found


def containers(page: str) -> tuple[list[Node], list[str]]:
    """The containers of a page in page order, and the pieces of its text.

    Text in furniture belongs to no container. Pieces end with a space where a
    block ends.
    """
    nodes, pieces, whole = scanned(page, set())
    opened = wrappers(whole)
    return scanned(page, opened)[:2] if opened else (nodes, pieces)


def scanned(page: str, opened: set[int]) -> tuple[list[Node], list[str], Area]:
    """Containers, text and furniture of a page; areas that start at ``opened`` are none."""
    root, areas, pieces = Node(None, "", 0, 0, 0, 0), [Area(-1, False)], []
    nodes, stack, at, waiting = [root], [("", root, False)], 0, Counter()
    hidden = links = written = text = prose = 0

    def put(piece: str) -> None:
        nonlocal text, prose
        if not piece:
            return
        length = len(piece) - piece.count(" ")
        own = length if (written or not links) and any(map(str.isalnum, piece)) else 0  # not the bars between links
        areas[-1].shown += own
        areas[-1].prose += own
        if not hidden:
            pieces.append(piece)
            text += length
            prose += own

    def close(place: int) -> None:
        nonlocal hidden, links, written
        while len(stack) > place:
            tag, node, hides = stack.pop()
            waiting[tag] -= 1
            hidden -= hides
            if hides:
                area = areas.pop()
                areas[-1].inner.append(area)
                areas[-1].prose += area.prose
                areas[-1].main |= area.main
                areas[-1].article |= area.article
            links -= tag == "a"
            written -= tag in WRITTEN
            if not stack or node is not stack[-1][1]:
                node.end, node.text, node.prose = len(pieces), text - node.text, prose - node.prose

    for match in TOKEN.finditer(page):
        put(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            put(" ")
        if match[2]:
            if waiting[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in VOID or match[4].endswith("/") or tag not in CONTAINERS | FURNITURE | WRITTEN | {"a", "ul", "ol", "section", "span", "p"}:
            continue
        if tag in ("p", "span") and "=" not in match[4] or tag == "a" and "href" not in match[4].lower():
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(match[4])) if "=" in match[4] else ""
        named = FURNITURE_NAMES.search(names) if names else None
        hides = tag not in ("html", "body", "article", "main") and (tag in FURNITURE or bool(named)) and match.start() not in opened
        if tag in ("p", "span") and not hides:
            continue
        outer = stack[-1][1]
        if (tag == "header" or named and named[0].strip(" \t\n_-").lower() == "header") and outer.in_article:
            hides = False
        node = outer
        if tag in CONTAINERS and not hides and not hidden:
            own = step(tag, names)
            node = Node(outer, own, outer.depth + 1, len(pieces), text, prose, outer.in_article or "article" in own or own.startswith("main"))
            nodes.append(node)
        stack.append((tag, node, hides))
        waiting[tag] += 1
        if hides:
            areas.append(Area(match.start(), tag in FURNITURE - SHORT or any(is_certain(name) for name in names.split())))
        elif tag in ("article", "main"):
            areas[-1].article = areas[-1].shows_article = True
            areas[-1].main |= tag == "main"
        hidden += hides
        links += tag == "a"
        written += tag in WRITTEN
    put(html.unescape(page[at:]))
    close(0)
    return nodes, pieces, areas[0]


def is_certain(name: str) -> bool:
    """Whether a class name belongs to furniture and never to a wrapper."""
    found = FURNITURE_NAMES.search(name)
    return bool(found) and found[0].strip("_-").lower() not in SHORT and not WRAPPING.search(name)


def held(nodes: list[Node], page: Node) -> bool:
    """Whether ``nodes`` hold all prose of a page, or all text of a page of links."""
    return sum(n.prose for n in nodes) == page.prose and (page.prose > 0 or sum(n.text for n in nodes) == page.text)


def best(nodes: list[Node]) -> Node:
    """The deepest container that holds all text outside links."""
    return max((n for n in nodes if held([n], nodes[0])), key=lambda n: n.depth)


def clean(nodes: list[Node], pieces: list[str]) -> str:
    return " ".join("".join(piece for node in nodes for piece in [*pieces[node.begin : node.end], " "]).split())


def main_text(page: str, path: str | None = None) -> str:
    """Text of the containers at ``path`` if they hold it all, or of the page's best container."""
    nodes, pieces = containers(page)
    chosen = [n for n in nodes if path and n.text and n.lies_at(path)]
    return clean(chosen if chosen and held(chosen, nodes[0]) else [best(nodes)], pieces)


def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best(containers(page.as_py() or "")[0]) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([n.path for n in found]), pa.array([n.text for n in found], pa.int64())], ["host", "path", "size"])


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host(url: Column) -> Column:
    name = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    return F.regexp_replace(name, r"^www\.", "")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    counted = named.select("host", "html").mapInArrow(votes, "host string, path string, size long").filter("size > 0 and host != ''").groupBy("host", "path").agg(F.count("*").alias("votes"))
    winners = stored(counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "paths")
    texts = named.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
