"""Parse HTML into a tree of visible elements, with browser-style error recovery.

Missing end tags and table parts are inferred, unmatched end tags are ignored, and content that a browser would not
display is dropped. Parsing takes linear time in the page size, even for malformed HTML.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

# Tags grouped by their parsing rules and default display in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
PARAGRAPHS = HEADINGS | LISTS | frozenset("p pre blockquote table dl figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main nav section summary""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noembed noframes noscript".split()
)
_INVISIBLE_TAGS = _RAW_TEXT_TAGS - {"textarea"} | frozenset(
    "template datalist svg canvas audio video object rp".split()
)
_SCOPE_TAGS = frozenset("table td th caption template object".split())

# Start tag -> (tags it implicitly closes, scope boundaries). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LISTS),
    "dt": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "dd": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "a": ({"a"}, _SCOPE_TAGS | LISTS),
    "option": ({"option"}, {"select"}),
    "tr": (CELLS | {"tr", "caption"}, {"table"}),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUPS, (CELLS | ROW_GROUPS | {"tr", "caption"}, {"table"})),
}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr"}

# Elements nested deeper than this are flattened: their text is kept, but their layout is lost.
MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_DISPLAY_NONE_PATTERN = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY_PATTERN = re.compile(
    r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. ``displayed=False`` hides the whole subtree, while descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str]
    displayed: bool = True
    visible: bool = True
    children: list[Element | str] = field(default_factory=list)


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {})
        self._open = [self.root]
        self._depths = defaultdict(list)

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.displayed and parent.visible:
            # Truncate long character references to avoid Python's int parsing limit; nine digits are already invalid.
            parent.children.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PARTS and not self._depths["table"]:
            self.text(" ")
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._close(["p"], _SCOPE_TAGS)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, ())
        if tag in CELLS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr", {})
        self._insert(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PARTS:
            self._close([tag], {"table"} - {tag})
        elif tag in _INVISIBLE_TAGS:
            self._close([tag], ())
        elif not self._close(
            HEADINGS if tag in HEADINGS else [tag],
            _SCOPE_TAGS | LISTS if tag == "li" else _SCOPE_TAGS,
        ):
            if tag in ("p", "br"):
                self._insert(tag, {})
                self._close([tag], ())

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        style = attributes.get("style", "")
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        )
        visibility = _VISIBILITY_PATTERN.search(style)
        element = Element(
            tag,
            attributes,
            displayed=parent.displayed
            and not is_hidden
            and not _DISPLAY_NONE_PATTERN.search(style),
            visible=(
                visibility[1].lower() == "visible" if visibility else parent.visible
            ),
        )
        if len(self._open) > MAX_DEPTH:
            element.children = parent.children
            if element.displayed and (tag in BLOCKS or tag in CELLS or tag == "br"):
                parent.children.append(Element("div", {}))
        elif element.displayed:
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost element in ``tags`` and its descendants, unless one of ``scope_tags`` is open in it."""
        depth = self._innermost(tags)
        if not depth or (
            depth + 1 < len(self._open) and self._innermost(scope_tags) > depth
        ):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True


def parse_html(page: str) -> Element:
    """Parse a page and return its body element. The html, head and body tags are implicit and ignored if present."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        builder.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["slash"]:
            builder.end(tag)
            continue
        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(markup["attributes"]))
        builder.start(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        if markup["attributes"].endswith("/") and (
            tag in _INVISIBLE_TAGS or tag in _RAW_TEXT_TAGS
        ):
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            builder.text(page[position:end])
            position = end
    builder.text(page[position:])
    return builder.root
