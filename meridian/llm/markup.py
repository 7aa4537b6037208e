"""Read raw web pages into text blocks that know their place in the page.

The reader follows how browsers repair markup where that decides which text belongs together: paragraphs,
list items and table cells end by themselves, stray end tags are ignored, and scripts and comments are skipped
whole. It runs in one pass over the page and keeps only the open elements.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template svg math object canvas video audio".split())
#: Elements that do not part text into blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open one of the named kinds when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"tr", "td", "th", "thead"}, "tfoot": {"tr", "td", "th", "tbody"}, "body": {"head"}}
#: Elements in which an outer list item, cell or paragraph stays open.
SCOPES = frozenset("ul ol dl table article section aside main div".split())

#: Elements and ARIA roles that frame an article but are no part of it.
FRAME_TAGS = frozenset("head nav footer aside button select fieldset dialog menu".split()) | RAW
FRAME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in class and id names that mark such frames.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification overlay pager pagination paywall popup promo promotion recommended related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words in class and id names that mark an article where the page has no element for it.
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# A quote only opens a value right after "="; one that never closes is a plain character.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
_WORD = re.compile(r"(?:(?:has|with|no|without)[-_ ]?)?[A-Z]?[a-z]+|[A-Z]+", re.ASCII)
_DIGITS = re.compile(r"\d+")

#: Deeper elements count as part of the one at this depth, which bounds the path that a block keeps.
DEPTH = 24


#: What an element is to the article: part of the page, inside a form, or inside another frame.
OPEN, FORM, FRAME = range(3)


class Element(NamedTuple):
    tag: str
    node: int
    chain: tuple
    frame: int
    article: int
    in_link: bool


class Piece(NamedTuple):
    node: int
    article: int
    text: str
    linked: bool


class Shape:
    """What one page shows at one node of its site's tree: the elements inside, and the text."""

    __slots__ = ("chain", "style", "text")

    def __init__(self, chain: tuple):
        self.chain, self.style, self.text = chain, 0, None


def stable_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _names(attributes: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}


class PageReader:
    """Collects the text blocks of one page and the shape of every node that holds them."""

    def __init__(self, site: str):
        root = stable_hash(site)
        self.open = [Element("", root, (root,), OPEN, 0, False)]
        self.counts = Counter()
        self.pieces: list[Piece] = []
        self.shapes: dict[int, Shape] = {}
        self._words: list[str] = []
        self._linked = True

    def read(self, page: str) -> PageReader:
        at = 0
        while True:
            start = page.find("<", at)
            self._text(page[at:] if start < 0 else page[at:start])
            if start < 0:
                break
            tag = _TAG.match(page, start)
            if not tag:
                follows = page[start + 1:start + 2]
                if page.startswith("<!--", start):
                    at = page.find("-->", start + 4) + 3
                elif follows in ("!", "?", "/"):
                    at = page.find(">", start) + 1
                elif follows.isascii() and follows.isalpha():
                    break  # The page ends inside a tag.
                else:
                    self._text("<")
                    at = start + 1
                if at <= start:
                    break
                continue
            name, at = tag[2].lower(), tag.end()
            if tag[1]:
                self._end(name)
            elif name in RAW:
                if name not in ("svg", "math") or not tag[3].endswith("/"):
                    close = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, at)
                    at = close.end() if close else len(page)
            elif name in VOID:
                if name == "hr":
                    self._flush()
                elif name == "br":
                    self._words.append(" ")
            else:
                self._start(name, tag[3])
        self._flush()
        return self

    def _text(self, raw: str) -> None:
        if raw and not self.open[-1].frame:
            self._words.append(unescape(raw) if "&" in raw else raw)
            if not self.open[-1].in_link and not raw.isspace():
                self._linked = False

    def _flush(self) -> None:
        """End the current block at the innermost open element that is not inline."""
        text = " ".join("".join(self._words).split()) if self._words else ""
        self._words = []
        if text:
            holder = next(e for e in reversed(self.open) if e.tag not in INLINE)
            self.pieces.append(Piece(holder.node, holder.article, text, self._linked))
            shape = self.shapes.get(holder.node)
            if shape is None:
                shape = self.shapes[holder.node] = Shape(holder.chain)
            shape.text = crc32(text.encode("utf-8", "surrogatepass"), shape.text or 0)
        self._linked = True

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._flush()
            if self.counts["p"]:
                self._close_within({"p"})
        if name in ENDS:
            self._close_within(ENDS[name])
        above = self.open[-1]
        self.counts[name] += 1
        if above.frame == FRAME:
            self.open.append(above._replace(tag=name))
            return
        named = _names(attributes)
        label = f"{named.get('class', '')} {named.get('id', '')}"
        words = {w.lower() for w in _WORD.findall(label)} if label != " " else ()
        role = named.get("role", "").lower()
        heading = len(name) == 2 and name[0] == "h"
        if (name in FRAME_TAGS or role in FRAME_ROLES or (name == "header" and above.article < 2)
                or (not heading and name not in ("html", "body", "main") and not FRAME_WORDS.isdisjoint(words))):
            frame = FRAME
        elif name == "form" or (above.frame == FORM and name not in ("article", "main")):
            frame = FORM  # Some sites wrap the whole page in a form; an article inside it counts.
        else:
            frame = OPEN
        article = max(above.article, 3 if name == "article" else 2 if name == "main" or role == "main"
                      or named.get("itemprop") == "articleBody" else 1 if name != "body" and not ARTICLE_WORDS.isdisjoint(words) else 0)
        if name in INLINE:
            self.open.append(above._replace(tag=name, frame=frame, in_link=above.in_link or name == "a"))
            return
        if len(above.chain) < DEPTH:
            node = stable_hash(f"{above.node}/{name}.{_DIGITS.sub('0', named.get('class', ''))}")
            chain = (*above.chain, node)
        else:
            node, chain = above.node, above.chain
        if not frame:
            shape = self.shapes.get(above.node)
            if shape is None:
                shape = self.shapes[above.node] = Shape(above.chain)
            shape.style = crc32(name.encode(), shape.style)
        self.open.append(Element(name, node, chain, frame, article, above.in_link))

    def _close_within(self, names: set[str]) -> None:
        """Close the innermost open element of these names, unless it lies outside a list, table or section begun since."""
        if not any(self.counts[n] for n in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in names:
                self._close_from(i)
                return
            if self.open[i].tag in SCOPES:
                return

    def _end(self, name: str) -> None:
        if name not in INLINE:
            self._flush()
        if self.counts[name]:
            i = len(self.open) - 1
            while self.open[i].tag != name:
                i -= 1
            self._close_from(i)

    def _close_from(self, i: int) -> None:
        if any(e.tag not in INLINE for e in self.open[i:]):
            self._flush()
        for element in self.open[i:]:
            self.counts[element.tag] -= 1
        del self.open[i:]


def article_pieces(pieces: list[Piece]) -> list[Piece]:
    """The blocks inside the best-marked article of a page; without any mark, all blocks but those made of links only."""
    best = max((p.article for p in pieces), default=0)
    return [p for p in pieces if p.article == best and (best or not p.linked)]
