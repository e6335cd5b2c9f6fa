"""Split HTML into leaf blocks: the runs of visible text between block-level tags.

Crawled pages are rarely well formed, so the parser accepts any input: missing end tags are inferred much as in a
browser, and unmatched ones are ignored. Parsing is linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import filterfalse
from typing import NamedTuple

# HTML tags grouped by how they are rendered.
BOX_TAGS = frozenset(
    "article aside center dialog div footer form header li main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    BOX_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend "
        "menu ol p pre search summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist noscript object option select svg template video".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])

# Start tag -> (open tags it implicitly closes, tags that begin a new nesting scope).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Page part -> keywords that commonly identify it in tags, classes, ids and roles.
PART_NAMES = {
    "comment": "comment comments commentlist discussion disqus feedback replies reply respond responses",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toc toolbar topnav",
    "extra": "more popular recommended related share sharing social tags teaser trending",
    "byline": "author bio byline date meta",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner brand head header logo masthead top topbar",
    "content": "article content entry main post prose story",
}
# Equivalent keywords on German, French, Spanish, Portuguese, Italian and Dutch sites.
_TRANSLATED_NAMES = {
    "comment": "kommentar kommentare commentaire commentaires comentario comentarios commento commenti reacties",
    "advert": "anzeige werbung publicite anuncio publicidad publicidade pubblicita advertentie reclame",
    "sidebar": "seitenleiste laterale lateral zijbalk",
    "footer": "fuss fusszeile impressum pied rodape",
    "header": "kopf kopfzeile entete cabecera cabecalho",
    "content": "artikel inhalt contenu articulo contenido conteudo articolo contenuto inhoud",
}
# Generic prefixes and suffixes that form compounds with the keywords, as in "mainmenu" and "adbox".
_FILLER_WORDS = "area bar block body box container left list main page right section site text top user wrap wrapper".split()
_PART_BY_NAME = {
    name: part
    for filler in [*_FILLER_WORDS, ""]
    for part, words in reversed(PART_NAMES.items())
    for word in [*words.split(), *_TRANSLATED_NAMES.get(part, "").split()]
    for name in (filler + word, word + filler)
}
# Classes that describe a state, topic or style rather than a page part: "has-sidebar", "tag-social", "border-top".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"""(?:.*--)?(?:has|is|no|not|with|without)[-_].*
      | (?:category|tag|topic|align|border|float|margin|padding|rounded)[-_].*
      | .*[-_](?:allowed|closed|disabled|enabled|free|open)
      | (?:.*:)?-?(?:top|bottom)-\d+""",
    re.IGNORECASE | re.VERBOSE,
)
# Page parts whose inline elements are treated as block-level when they appear between blocks.
_INSERTED_PARTS = frozenset(["advert", "notice"])

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z!?/]))
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class PartHint(NamedTuple):
    """A keyword match suggesting which ``part`` of the page an element is.

    Attributes:
        source: ``tag``, ``role``, ``class`` or ``id``.
        word: The entry in ``words`` that matched the part.
        is_exact: Whether all words are part keywords or fillers, as in "comment-list" but not "side-effects".
        is_also_content: Whether any of the element's names also matches a main content keyword.
    """

    part: str
    source: str
    word: str
    words: tuple[str, ...]
    is_exact: bool
    is_also_content: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    Attributes:
        box: The nearest container ancestor, or None for the root.
        tags: The tags of this element and its ancestors.
        parts: The page parts assigned to this element and its ancestors; ``part`` is the innermost.
        path: An ID shared by elements with the same sequence of tags and classes from the root.
        blocks: The indices of the blocks it contains.
    """

    tag: str
    name: PartHint | None = None
    parent: Element | None = field(default=None, repr=False)
    box: Element | None = field(default=None, repr=False)
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    part: str = ""
    path: int = 0
    blocks: range = range(0)

    def take_part(self, part: str) -> None:
        """Assign ``part`` in addition to the parts inherited from the parent. If it is empty, only inherit."""
        self.parts = _with_name(self.parent.parts, part) if part else self.parent.parts
        self.part = part or self.parent.part


class Block(NamedTuple):
    """Unescaped, whitespace-normalised text with its link density and enclosing element."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A page's blocks and block-level elements, both in document order."""

    blocks: list[Block]
    elements: list[Element]

    def ignore_names(self, misnamed: Collection[Element]) -> None:
        """Recompute every element's parts, ignoring all but main content hints on the ``misnamed`` elements."""
        for element in self.elements[1:] if misnamed else []:
            if element in misnamed:
                element.take_part("content" if element.name.is_also_content else "")
            else:
                element.take_part(element.name.part if element.name else "")


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag, its nearest block-level element (possibly itself) and that element's depth."""

    tag: str
    element: Element
    element_depth: int
    is_hidden: bool
    link: str | None


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return the page's blocks in document order, excluding scripts, styles, form controls and hidden elements."""
    return parse_page(page_html).blocks


def parse_page(page_html: str) -> Page:
    """Parse HTML into leaf blocks and block-level elements, assuming all part hints are correct."""
    parser = _PageParser()
    for token in _TOKEN_PATTERN.finditer(page_html):
        text, _, slash, tag, attributes = token.groups()
        if text:
            parser.text(text)
        elif tag and (tag := tag.lower()) not in _PAGE_TAGS:
            if slash:
                parser.end(tag)
            else:
                parser.start(tag, attributes)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._elements = [Element("body")]
        self._open = [_OpenTag("body", self._elements[0], 0, False, None)]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._paths: dict[tuple[int, str, str], int] = {}
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        current = self._open[-1]
        if current.is_hidden or not self._texts and text.isspace():
            return
        if "&" in text:
            # Truncate decimal references: int() rejects thousands of digits, and eight already exceed the Unicode range.
            text = html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        self._texts.append(text)
        # Fragment links in headings are permalinks rather than navigation, so exclude them from link density.
        if current.link is not None and not (
            current.element.tag in HEADING_TAGS and "#" in current.link[:-1]
        ):
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        hint, classes, hides_content, href, is_self_closing = _parse_start_tag(
            tag, "" if tag in _VOID_TAGS else attributes
        )
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.end(self._open[close_depth].tag)
        is_block = tag in _BLOCK_TAGS or hint and self._stands_alone(tag, hint.part)
        if is_block:
            self._end_block()
            if (
                self._open[-1].element.tag == "p"
                and self._open[-1].tag not in _SKIPPED_TAGS
            ):
                self._close(self._open[-1].element_depth)
        elif tag == "br":
            self.text(" ")
        if is_self_closing:
            return

        _, element, element_depth, is_hidden, link = self._open[-1]
        if is_block:
            block_tag = tag if tag in _BLOCK_TAGS else "div"
            element = self._child(element, block_tag, hint, classes)
            element_depth = len(self._open)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag,
                element,
                element_depth,
                is_hidden or hides_content,
                link if href is None else href,
            )
        )

    def end(self, tag: str) -> None:
        depths = self._depths[tag]
        is_block = depths and self._open[depths[-1]].element_depth == depths[-1]
        if depths and (
            is_block
            or tag in _SKIPPED_TAGS
            or depths[-1] > self._open[-1].element_depth
        ):
            self._close(depths[-1])
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        self._close(0)
        return Page(self._blocks, self._elements)

    def _stands_alone(self, tag: str, part: str) -> bool:
        """Return whether to treat a custom or inline element with a part hint as block-level. Never true mid-text."""
        if not (part in _INSERTED_PARTS or "-" in tag):
            return False
        parent = self._open[-1].element
        return not self._texts and (parent.tag in BOX_TAGS or parent.box is None)

    def _child(
        self, parent: Element, tag: str, name: PartHint | None, classes: str
    ) -> Element:
        child = Element(
            tag,
            name,
            parent,
            box=parent if parent.tag in BOX_TAGS or parent.box is None else parent.box,
            tags=_with_name(parent.tags, tag),
            path=self._paths.setdefault(
                (parent.path, tag, classes), len(self._paths) + 1
            ),
            blocks=range(len(self._blocks), len(self._blocks)),
        )
        child.take_part(name.part if name else "")
        self._elements.append(child)
        return child

    def _innermost(self, tags: list[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, element_depth, _, _ = self._open[-1]
            if element_depth == len(self._open) - 1:
                self._end_block()
                element.blocks = range(element.blocks.start, len(self._blocks))
            self._open.pop()
            self._depths[tag].pop()

    def _end_block(self) -> None:
        if not self._texts or self._open[-1].is_hidden:
            return
        if text := " ".join("".join(self._texts).split()):
            self._blocks.append(
                Block(
                    text, min(1.0, self._link_chars / len(text)), self._open[-1].element
                )
            )
        self._texts, self._link_chars = [], 0


@lru_cache(4096)
def _with_name(names: frozenset[str], name: str) -> frozenset[str]:
    return names | {name}


def _select_part_hint(names: Mapping[str, str]) -> PartHint | None:
    """Select the best hint from an element's names, keyed by source. Rank by ``PART_NAMES`` order, then exactness."""
    hints = []
    for source, source_names in names.items():
        for name in filterfalse(
            _MODIFIER_CLASS_PATTERN.fullmatch, source_names.split()
        ):
            words = tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(name))
            is_exact = all(
                word in _PART_BY_NAME or word in _FILLER_WORDS for word in words
            )
            hints += [
                PartHint(_PART_BY_NAME[word], source, word, words, is_exact, False)
                for word in words
                if word in _PART_BY_NAME
            ]
    if not hints:
        return None
    best = min(
        hints, key=lambda hint: (list(PART_NAMES).index(hint.part), not hint.is_exact)
    )
    return best._replace(is_also_content=any(hint.part == "content" for hint in hints))


@lru_cache(512)
def _parse_start_tag(
    tag: str, attributes: str
) -> tuple[PartHint | None, str, bool, str | None, bool]:
    """Parse a start tag into ``(hint, classes, hides_content, href, is_self_closing)``."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    roles = f"{attrs.get('role', '')} {attrs.get('itemprop', '')}"
    hint = _select_part_hint(
        {"tag": tag, "role": roles, "class": classes, "id": attrs.get("id", "")}
    )
    hides_content = (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    is_self_closing = tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/")
    return (
        hint,
        classes,
        hides_content,
        attrs.get("href") if tag == "a" else None,
        is_self_closing,
    )
