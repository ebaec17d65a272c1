"""Read the text blocks of a web page and tell its article from what surrounds it."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from functools import lru_cache

# A quote opens a value only after an equals sign, and only if the closing one ends the value.
# Nothing is tried twice: broken pages take time in proportion to their length.
_ATTRIBUTES = r"""(?:[^>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+')(?=[\s/>]|\Z))?+)*+"""
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|noscript|iframe|textarea|title)(?=[\s/>]){_ATTRIBUTES}>.*?(?=</(?P=raw)[\s/>]|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")

#: Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article.
SURROUNDINGS = frozenset("nav aside footer form button select menu dialog head template svg object".split())
#: Elements whose end tag may be left out: what ends them, and the elements that shield them from it.
OPEN_ENDED = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "td": ("td th tr tbody thead tfoot", "table"),
    "th": ("td th tr tbody thead tfoot", "table"),
    "tr": ("tr tbody thead tfoot", "table"),
    "option": ("option", "select"),
    "head": (" ".join(BLOCKS), "html"),
    "p": (" ".join(BLOCKS), "table td th button object template"),
}
#: For each element, the open-ended ones that its start tag ends, with their shields.
ENDS = {
    name: [(ended, shields.split()) for ended, (enders, shields) in OPEN_ENDED.items() if name in enders.split()]
    for name in BLOCKS
}
#: An end tag reaches no element outside the innermost of these.
SCOPES = ("table", "td", "th", "template", "object")
TABLE_PARTS = frozenset("table tbody thead tfoot tr td th".split())

#: Words in a class or id that mark menus, notices, adverts, forms and reader comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay comment comments disqus reply replies respond sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager share sharing social related recommended newsletter "
    "subscribe subscription signup login search footer masthead skip widget toolbar".split()
)
#: Words that only say what kind of box it is: "share-buttons" is a mark, "share-price" is not.
BOX_WORDS = frozenset(
    "area bar block bottom box button buttons container content form global group header holder inner item items left "
    "link links list main message outer page panel post posts primary right secondary section site slot text thread "
    "top unit wrap wrapper".split()
)
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu menubar form".split())


@lru_cache(4096)
def _is_mark(label: str) -> bool:
    """Whether one class name or id marks surroundings: a mark, and else only words for boxes."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])|\d+x\d+", " ", label).lower())
    return not MARKS.isdisjoint(words) and all(word in MARKS or word in BOX_WORDS for word in words)


def _is_surrounding(name: str, attributes: str, in_article: bool) -> bool:
    if name in SURROUNDINGS or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    for match in ATTRIBUTE.finditer(attributes):
        kind, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if kind in ("class", "id") and any(map(_is_mark, value.split())):
            return True
        if kind == "role" and value.lower() in ROLES:
            return True
        if kind == "hidden" or (kind == "aria-hidden" and value.lower() == "true"):
            return True
        if kind == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


class _OpenElements:
    """The elements open at one place of a page, and whether they hide it or make it an article."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, bool, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.hidden = self.articles = 0

    def last(self, *names: str) -> int:
        """Place of the innermost open element with one of the names, -1 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def open(self, name: str, hides: bool) -> None:
        article = name in ("article", "main") and not hides
        self.places[name].append(len(self.elements))
        if name in BLOCKS:
            self.places["any block"].append(len(self.elements))
        self.elements.append((name, hides, article))
        self.hidden += hides
        self.articles += article

    def close_from(self, place: int) -> None:
        while len(self.elements) > place:
            name, hides, article = self.elements.pop()
            self.places[name].pop()
            if name in BLOCKS:
                self.places["any block"].pop()
            self.hidden -= hides
            self.articles -= article

    def start(self, name: str) -> None:
        """End the open-ended elements that a start tag ends."""
        for ended, shields in ENDS.get(name, ()):
            if self.places[ended] and self.places[ended][-1] > self.last(*shields):
                self.close_from(self.places[ended][-1])

    def end(self, name: str) -> None:
        """Close the element that an end tag means, with all that it holds; stray ones mean none."""
        place = self.last(name)
        if place < 0:
            return
        if name in TABLE_PARTS:
            within = self.last("table")
        elif name in SCOPES:
            within = place
        else:
            within = self.last(*SCOPES) if name in BLOCKS else self.last("any block")
        if place >= within:
            self.close_from(place)


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """All text blocks of a page in page order, each with where it stands.

    That is "article", "surroundings" (menus, notices, adverts, forms, comments and hidden
    parts) or, if no element assigns the block, "open". Markup and scripts are left out.
    References are decoded and white space in a block is one space. Broken and cut-off markup
    is read as far as it goes: elements end where a browser would end them.
    """
    blocks: list[tuple[str, str]] = []
    text: list[str] = []
    around: list[str] = []
    inside = _OpenElements()

    def finish() -> None:
        for parts, place in ((text, "article" if inside.articles else "open"), (around, "surroundings")):
            if parts:
                block = " ".join(html.unescape("".join(parts)).split())
                parts.clear()
                if block:
                    blocks.append((place, block))

    at = 0
    page = page or ""
    for token in TOKEN.finditer(page):
        if token.start() > at:
            (around if inside.hidden else text).append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in BLOCKS:
            finish()
        elif name == "br":
            (around if inside.hidden else text).append(" ")
        if not name:
            continue
        if token["close"]:
            inside.end(name)
            continue
        inside.start(name)
        if name not in VOID and not token["attributes"].endswith("/"):
            inside.open(name, _is_surrounding(name, token["attributes"], inside.articles > 0))
    if at < len(page):
        (around if inside.hidden else text).append(page[at:])
    finish()
    return blocks


def text_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """Blocks of the article and blocks that no element assigns, each in page order."""
    blocks = page_blocks(page)
    return [block for place, block in blocks if place == "article"], [block for place, block in blocks if place == "open"]


def shared_lines(lines: list[int], others: list[int]) -> list[bool]:
    """Which lines lie on a longest common subsequence with the other page's lines.

    Bit-parallel: one big integer per line of the other page holds a row of the usual table.
    """
    places: dict[int, int] = {}
    for k, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(lines)) - 1
    row, rows = full, []
    for line in others:
        found = row & places.get(line, 0)
        row = ((row + found) | (row - found)) & full
        rows.append(row)
    shared = [False] * len(lines)
    i, j = len(others), len(lines)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        elif i > 1 and not rows[i - 2] >> (j - 1) & 1:
            i -= 1
        else:
            shared[j - 1] = True
            i, j = i - 1, j - 1
    return shared
