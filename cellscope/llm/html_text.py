"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element gives one line. Lines of elements that are
boilerplate by their name, role or class (menus, headers, footers, sidebars, adverts, forms,
notices, reader comments) are left out. Where only a part of a class name says so, as in
``has-sidebar``, or the element is a form, an aside or a header, it may as well be a wrapper of the
whole page, and is taken for one if it holds more than half of the text. The text lengths of the rest, links not counted, are
summed over sliding windows of ``WINDOW`` lines: the article lies between the first point where these
sums surge and the last where they dive, and all of its lines are kept, with the short ones beside
them in the same container. If one element marked as article holds most of that text, the rest is left out.

Null and empty pages, and pages without text, give an empty text. Repeated rows are treated
alike, an empty table gives an empty result, and other columns do not matter.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: The article's outermost windows hold at least this share of the text of a typical window.
SURGE = 0.15
#: Characters of a line that count in its windows, so that one long block does not dwarf the others.
LONG_LINE = 500
#: An element marked as article bounds the text if it holds more than this share of it.
MOST = 2 / 3
#: Articles nested deeper count as part of those around them.
MAX_NESTED = 20

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+(?=>)|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content is not text of the page.
RAW = frozenset("script style noscript template svg iframe object textarea title math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset("nav footer menu dialog select button head".split())
#: These may also wrap the article.
DOUBTFUL = frozenset("header aside form".split())
#: Classes, ids and roles of boilerplate; as a part of a longer name they are a hint.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination
    popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    alert complementary contentinfo""".split()
)
ARTICLE = frozenset(["article", "main"])
CONTAINERS = ARTICLE | {"div", "section"}
#: An open one of these ends where the next block starts.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


class Line(NamedTuple):
    text: str
    linked: int
    container: int  # the innermost one that is open, 0 for the page
    articles: tuple[int, ...]  # the containers around it that are marked as articles
    doubtful: bool  # lies in an article within boilerplate
    hinted: tuple[int, ...]  # the containers around it that may be boilerplate

    @property
    def plain(self) -> int:
        return max(0, len(self.text) - self.linked)


class Container(NamedTuple):
    name: str
    number: int
    articles: tuple[int, ...]  # the containers marked as articles around it, itself included
    doubtful: bool
    around: tuple[str, int] | None  # the boilerplate element it was found in, and how many of that name are open
    hinted: tuple[int, ...]  # the containers around it that may be boilerplate, itself included


SURE, HINTED = 2, 1


def _boilerplate(name: str, attributes: str) -> int:
    """Whether an element is boilerplate for ``SURE``, may be by a hint (``HINTED``), or is not (0)."""
    if name in BOILERPLATE:
        return SURE
    found = HINTED if name in DOUBTFUL else 0
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return SURE
        if key == "style":
            if re.search(r"display\s*:\s*none", value):
                return SURE
        elif name not in ("body", "html") and not MARKS.isdisjoint(_WORD.findall(value)):
            if any(part in MARKS or part.startswith("comment") for part in value.split()):
                return SURE
            found = HINTED
    return found


def page_lines(page: str) -> list[Line]:
    """The text of each block outside boilerplate, with references decoded and white space made single."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = links = depth = at = n_containers = 0
    containers = [Container("", 0, (), False, None, ())]
    open_names: Counter[str] = Counter()
    skipped = ""  # name of the boilerplate element that is open, and how many of that name

    def end_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                inner = containers[-1]
                lines.append(Line(text, linked, inner.number, inner.articles, inner.doubtful, inner.hinted))
            parts.clear()
        linked = 0

    while at < len(page):
        tag = _MARKUP.search(page, at)
        start = tag.start() if tag else len(page)
        if not skipped and start > at:
            parts.append(page[at:start])
            if links:
                linked += start - at
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        around = None
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            if skipped in SELF_CLOSING and name not in INLINE and name not in VOID:
                skipped = ""  # and what follows is looked at below
            elif name in ARTICLE and not closing and not containers[-1].articles and name != skipped:
                around, skipped = (skipped, depth), ""
            else:
                depth += (name == skipped) * (-1 if closing else 1)
                if not depth:
                    skipped = ""
                continue
        if name not in INLINE:
            end_line()
        if name == "a":
            links = 0 if closing else 1
        if name in VOID:
            continue
        kind = 0 if closing else _boilerplate(name, tag[3])
        if kind == SURE or (kind and (name in INLINE or name in SELF_CLOSING)):
            end_line()
            skipped, depth = name, 1
        elif not closing and (kind or name in CONTAINERS or open_names[name]):
            n_containers += 1
            outer = containers[-1]
            articles = outer.articles
            if (name in ARTICLE or 'role="main"' in tag[3]) and len(articles) < MAX_NESTED:
                articles += (n_containers,)
            hinted = outer.hinted + (n_containers,) * (kind == HINTED and len(outer.hinted) < MAX_NESTED)
            containers.append(Container(name, n_containers, articles, outer.doubtful or around is not None, around, hinted))
            open_names[name] += 1
        elif open_names[name]:
            while True:
                last = containers.pop()
                open_names[last.name] -= 1
                if last.around:
                    skipped, depth = last.around
                if last.name == name:
                    break
    end_line()
    return lines


def _typical(sums: list[int]) -> int:
    """Half of the text lies in windows of at least this size."""
    left = sum(sums) / 2
    for size in sorted(sums, reverse=True):
        left -= size
        if left <= 0:
            return size
    return 0


def _without_hinted(lines: list[Line]) -> list[Line]:
    """The lines outside containers that may be boilerplate and do not hold most of the text."""
    held = Counter()
    for line in lines:
        held.update(dict.fromkeys(line.hinted, line.plain))
    half = sum(line.plain for line in lines) / 2
    return [line for line in lines if all(held[c] > half for c in line.hinted)]


def main_text(page: str | None) -> str:
    """The lines between surge and dive, joined by spaces."""
    lines = _without_hinted(page_lines(page or ""))
    # Cards in a sidebar hold less text than the page; an article in a wrapper that looks like one holds more.
    if 2 * sum(line.plain for line in lines if line.doubtful) <= sum(line.plain for line in lines):
        lines = [line for line in lines if not line.doubtful]
    sizes = [min(line.plain, LONG_LINE) for line in lines]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(max(1, len(sizes) - WINDOW + 1))]
    least = max(1, SURGE * _typical(sums))
    full = [i for i, size in enumerate(sums) if size >= least]
    if not full:
        return ""
    reach = range(full[0], min(len(lines), full[-1] + WINDOW))
    # The outer windows reach over lines of the page before and after the article.
    long = [i for i in reach if WINDOW * sizes[i] >= least]

    def beside(edge: int) -> list[int]:
        among = range(len(lines)) if lines[edge].container else reach
        return [i for i in among if lines[i].container == lines[edge].container and sizes[i]]

    kept = lines[min(beside(long[0])) : max(beside(long[-1])) + 1]
    held = Counter()
    for line in kept:
        held.update(dict.fromkeys(line.articles, line.plain))
    most = [(size, -article) for article, size in held.items() if size > MOST * sum(line.plain for line in kept)]
    if most:
        kept = [line for line in kept if -min(most)[1] in line.articles]
    return " ".join(line.text for line in kept)


def extracted(page: Column) -> Column:
    """Column of main texts for a column of HTML."""

    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(of, "string")(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` and its length ``n_chars`` for every page (``page_id, url, html``)."""
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
