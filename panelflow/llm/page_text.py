"""Main text of web pages by composite text density.

A page is read into a tree of its elements. Elements that say themselves that they are no article
(menus, forms, comments, by tag, role or name) are left out. Each other element gets its
characters per tag, adjusted for links, and the sum of these densities over its children. The
element with the largest sum is the core of the article; if it lies in an element marked as article,
that is taken whole. The least density between the core and the body is the threshold: parts beside
them that reach it belong to the article as well. Lists of links do not.

Every page is read whole and on its own, so the work is one pass without a shuffle.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements inside a line of text. They neither start a block nor lower a density; links do the latter.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
#: Never part of an article.
NO_ARTICLE = frozenset(
    "head script style title noscript template nav footer aside form button select textarea dialog iframe object "
    "noembed noframes svg canvas audio video menu datalist".split()
)
NO_ARTICLE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split()
)
#: Words in a class or id that name a part of the page other than the article.
NO_ARTICLE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notification alert popup modal overlay newsletter subscribe subscription signup login sidebar widget menu nav "
    "navbar navigation breadcrumb breadcrumbs pagination pager footer masthead comment comments disqus respond replies "
    "related recommended recommendations share sharing social toolbar search copyright".split()
)
#: Words beside them that only describe the layout, as in "no-sidebar".
LAYOUT_NAMES = frozenset("no has with without layout".split())
#: Start tags that end an open element of the given kinds, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, {"td", "th", "table"}),
}
#: An element inside one of these can't end what lies around it.
SCOPES = frozenset("html body table td th article main section aside nav header footer form".split())
#: A part with so many links, and more than this share of its text in them, is a menu.
MENU_LINKS = 3
MENU_SHARE = 0.8
#: Belong to the article also where they lie beside its text and are short.
HEADLINES = frozenset(("h1", "h2"))

_TAG = re.compile(
    r"""</?([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+)*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Page:
    """Elements in page order, parents first; texts name the element that holds them directly."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    named_out: list[bool] = field(default_factory=lambda: [False])
    #: (element, text); a text of None ends a block.
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def _named_out(attributes: str) -> bool:
    """Whether role, class or id say that an element is no article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "role" and value.strip().lower() in NO_ARTICLE_ROLES:
            return True
        if name in ("class", "id"):
            for one in value.split():
                parts = {part.lower() for part in _NAME_PARTS.findall(one)}
                if parts & NO_ARTICLE_NAMES and not parts & LAYOUT_NAMES:
                    return True
    return bool(re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)))


def _read(source: str) -> _Page:
    """Reads markup as leniently as browsers do where it matters for text: no input is an error."""
    page, stack, at = _Page(), [0], 0
    still_open = Counter()  # spares the walk up a deep page for what isn't open

    def close(kinds: set[str], until: frozenset[str] | set[str]) -> None:
        if not any(still_open[kind] for kind in kinds):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in kinds:
                if any(page.tags[node] not in INLINE for node in stack[depth:]):
                    page.texts.append((stack[depth], None))
                still_open.subtract(page.tags[node] for node in stack[depth:])
                del stack[depth:]
                return
            if tag in until:
                return

    while at < len(source):
        start = source.find("<", at)
        if start < 0:
            start = len(source)
        if start > at:
            page.texts.append((stack[-1], source[at:start]))
        if start == len(source):
            break
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = len(source) if end < 0 else end + 3
            continue
        if source.startswith(("<!", "<?"), start):
            end = source.find(">", start)
            at = len(source) if end < 0 else end + 1
            continue
        found = _TAG.match(source, start)
        if found is None:
            if re.match(r"</?[a-zA-Z]", source[start : start + 3]):
                break  # the page ends inside a tag
            page.texts.append((stack[-1], "<"))
            at = start + 1
            continue
        at, tag = found.end(), found[1].lower()
        if source[start + 1] == "/":
            if tag == "p" and not still_open["p"]:
                page.texts.append((stack[-1], None))
            elif tag not in ("html", "body"):
                close({tag}, SCOPES - {tag})
            continue
        if tag == "html" or still_open["body"] and tag == "body":
            continue
        if tag not in INLINE:
            close({"p"}, SCOPES)
        if tag in ENDS:
            close(*ENDS[tag])
        node = len(page.tags)
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.named_out.append(tag not in ("html", "body") and _named_out(found[2]))
        if tag in ("br", "td", "th"):
            page.texts.append((node, " "))
        elif tag not in INLINE:
            page.texts.append((node, None))
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(source, at)
            at = len(source) if end is None else end.start()
        if tag not in VOID:
            stack.append(node)
            still_open[tag] += 1
    return page


def _left_out(page: _Page, by_name: bool) -> list[bool]:
    """Elements outside every possible article, with all they hold."""
    holds = [tag in ("article", "main") for tag in page.tags]
    inside = holds.copy()
    for node in range(len(page.tags) - 1, 0, -1):
        holds[page.parents[node]] |= holds[node]
    out = [False] * len(page.tags)
    for node in range(1, len(page.tags)):
        parent = page.parents[node]
        inside[node] |= inside[parent]
        tag = page.tags[node]
        out[node] = (
            out[parent]
            or tag in NO_ARTICLE
            or (tag == "header" and not inside[node] and not holds[node])
            or (by_name and page.named_out[node] and not holds[node])
        )
    return out


def _density(chars: int, tags: int, link_chars: int, links: int, page_links: float) -> float:
    """Characters per tag, raised for parts with few links and lowered for parts with many.

    The base of the logarithm is one higher than in the published measure, which has no value on
    pages without any link.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    plain = max(chars - link_chars, 1)
    base = 1 + math.log(chars / plain * link_chars + page_links * chars + math.e)
    ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return chars / tags * math.log(max(ratio, 1.0) + 1) / math.log(base)


def _article(page: _Page, out: list[bool]) -> list[bool]:
    """Which elements belong to the article."""
    n = len(page.tags)
    inline = [tag in INLINE for tag in page.tags]
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    linked = [False] * n
    for node in range(1, n):
        linked[node] = page.tags[node] == "a" or linked[page.parents[node]]
        links[node] = int(page.tags[node] == "a" and not out[node])
        tags[node] = int(not out[node] and not inline[node]) + links[node]
    own = [0] * n
    for node, text in page.texts:
        if text and not out[node]:
            size = len("".join(text.split()))
            own[node] += size
            chars[node] += size
            link_chars[node] += size * linked[node]
    for node in range(n - 1, 0, -1):
        for counts in (chars, link_chars, tags, links, *([own] if inline[node] else [])):
            counts[page.parents[node]] += counts[node]
    page_links = link_chars[0] / max(chars[0], 1)
    density = [_density(*counts, page_links) for counts in zip(chars, tags, link_chars, links)]
    sums = [_density(size, 1, 0, 0, page_links) for size in own]  # an element's own lines count as a child
    for node in range(1, n):
        if not inline[node]:
            sums[page.parents[node]] += density[node]
    blocks = [node for node in range(n) if chars[node] and not inline[node]]
    if not blocks:
        return [False] * n
    core = max(blocks, key=lambda node: (sums[node], -node))
    path = _around(page, core)
    marked = next((x for tag in ("article", "main") for x in path if page.tags[x] == tag), None)
    if marked is not None:
        path = path[path.index(marked) :]
    threshold = min(density[node] for node in path if page.tags[node] != "html" or node == path[0])
    above = set(path[1:])
    menu = [links[x] >= MENU_LINKS and link_chars[x] > MENU_SHARE * chars[x] and not inline[x] for x in range(n)]
    kept = [False] * n
    for node in range(n):
        parent = page.parents[node]
        if node == path[0] or (node in above and own[node]):
            kept[node] = True
        elif node in above or out[node] or menu[node] or parent < 0:
            continue
        elif parent not in above:
            kept[node] = kept[parent]
        elif marked is None:
            kept[node] = inline[node] or density[node] >= threshold or page.tags[node] in HEADLINES
        else:
            kept[node] = page.tags[node] == page.tags[marked] and density[node] >= threshold
    return kept


def _around(page: _Page, node: int) -> list[int]:
    """An element and those around it, inside out."""
    path = [node]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    return path


def main_text(source: str | None) -> str:
    """The article of one page: its blocks, white space within them as one space, apart by an empty line."""
    if not source:
        return ""
    page = _read(source)
    for by_name in (True, False):  # names may mark the whole page, which then says nothing
        out = _left_out(page, by_name)
        if any(text and not out[node] and not text.isspace() for node, text in page.texts):
            break
    kept = _article(page, out)
    blocks, line = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(" ".join(html.unescape("".join(line)).split()))
            line = []
        elif kept[node]:
            line.append(text)
    return "\n\n".join(block for block in blocks if block)


def _texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None).astype("string")


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its code points.

    Pages that are NULL, empty or without an article get an empty text. Repeated rows are kept, and
    columns named ``text`` or ``n_chars`` are replaced. Markup that is cut off or wrongly nested is
    read as far as it goes.
    """
    extract = F.pandas_udf(_texts, "string")
    return pages.withColumn("text", extract(F.col(f"`{html_column}`"))).withColumn("n_chars", F.length("text").cast("long"))
