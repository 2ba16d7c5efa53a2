"""Extract elements from an HTML page, implicitly closing unclosed tags as a browser does."""

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from html.entities import html5
from typing import NamedTuple
from urllib.parse import urljoin

# From the HTML standard: void elements (no content) and raw text elements (content is not markup).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noembed noframes xmp".split()
)
# From the HTML standard: block elements, which close an open paragraph, and table elements.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form header hr "
    "li main nav ol p pre section table ul".split()
)
_TABLE_PART_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_CELL_SCOPE_TAGS = frozenset("caption table td template th".split())
_BLOCK_SCOPE_TAGS = _CELL_SCOPE_TAGS | _BLOCK_TAGS
_TABLE_SCOPE_TAGS = frozenset(("table", "template"))
# From the HTML standard: tags that end foreign content (SVG, MathML), and its integration points.
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | frozenset(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split()
)
_INTEGRATION_POINT_TAGS = frozenset(
    "desc foreignobject mi mn mo ms mtext title".split()
)

# Map each tag to the open elements it closes and the scope boundaries that stop the search.
_CLOSED_BY_START = {
    "a": ({"a"}, _BLOCK_SCOPE_TAGS),
    "li": ({"li"}, _BLOCK_SCOPE_TAGS - {"address", "div", "p"}),
    "tr": ({"td", "th", "tr"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _CELL_SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), (_TABLE_PART_TAGS - {"table"}, _TABLE_SCOPE_TAGS)
    ),
}
_CLOSED_BY_END = {
    **{tag: ({tag}, _CELL_SCOPE_TAGS) for tag in _BLOCK_TAGS},
    **{tag: ({tag}, _TABLE_SCOPE_TAGS) for tag in _TABLE_PART_TAGS},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _CELL_SCOPE_TAGS)),
    "li": ({"li"}, _CELL_SCOPE_TAGS | {"ol", "ul"}),
    "template": ({"template"}, ()),
}

_TOKEN_PATTERN = re.compile(
    r"""([^<]++|<(?![a-z!?/]))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z") for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In attributes, named entities must match in full, and ``&copy`` in ``&copy=2`` is not an entity.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"(?ai)&(?:#\w+;?|([a-z0-9]++(?:;|(?!=))))")


def _decode_entity(entity: re.Match) -> str:
    return html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): _ATTRIBUTE_ENTITY_PATTERN.sub(_decode_entity, "".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _resolve_link(url: str, attributes: dict[str, str]) -> str | None:
    link = attributes.get("href", attributes.get("src"))
    try:
        return None if link is None else urljoin(url, link.strip(" \t\n\f\r"))
    except ValueError:
        return None


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the parser state for its content."""

    tag: str
    number: int = 0
    listed: dict | None = None
    nearest_listed: int = 0
    keeps_text: bool = False
    is_hidden: bool = False
    is_foreign: bool = False


class Outline:
    """A page's ``elements`` matching ``tags`` (see ``markup`` for the schema) and their ``text``.

    Elements store offsets into a shared text buffer, so its size is independent of nesting depth.
    """

    def __init__(
        self, url: str, html: str, tags: Collection[str], text_of: Collection[str]
    ):
        self.elements, self.text = [], bytearray()
        self._url = url
        self._tags = tags
        self._text_of = text_of
        self._stack = [_OpenElement("")]
        self._depths = defaultdict(list)
        position, raw_texts = 0, []
        while token := _TOKEN_PATTERN.match(html, position):
            (text, is_end_tag, tag, raw_attributes), position = (
                token.groups(),
                token.end(),
            )
            parent, tag = self._stack[-1], tag and tag.lower()
            if text and parent.keeps_text:
                self.text += unescape(text).encode()
            elif is_end_tag:
                self._close(*_CLOSED_BY_END.get(tag) or ((tag,), _BLOCK_SCOPE_TAGS))
            elif tag:
                open_element = self._open(tag, raw_attributes, position)
                if tag in _RAW_TEXT_TAGS and not parent.is_foreign:
                    start = position
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
                    if open_element.listed and tag in text_of:
                        raw_texts.append(
                            (open_element.listed, html[start:position].encode())
                        )
        self._close_from(1)
        for record, content in raw_texts:
            record.update(
                text_start=len(self.text), text_end=len(self.text) + len(content)
            )
            self.text += content

    def _open(self, tag: str, raw_attributes: str, element_id: int) -> _OpenElement:
        while self._stack[-1].is_foreign and tag in _FOREIGN_BREAKOUT_TAGS:
            self._close_from(len(self._stack) - 1)
        is_foreign = self._stack[-1].is_foreign or tag in ("svg", "math")
        if not is_foreign:
            self._close_before(tag)

        parent, record = self._stack[-1], None
        if tag in self._tags and not parent.is_hidden:
            attributes = _parse_attributes(raw_attributes)
            record = {
                "tag": tag,
                "attributes": attributes,
                "link": _resolve_link(self._url, attributes),
            }
            record.update(place=len(self.elements) + 1, text_start=len(self.text))
            record.update(owner=parent.nearest_listed, family=parent.number)
            self.elements.append(record)
        is_hidden = parent.is_hidden or tag == "template"
        open_element = _OpenElement(
            tag,
            element_id,
            record,
            record["place"] if record else parent.nearest_listed,
            (parent.keeps_text or tag in self._text_of) and not is_hidden,
            is_hidden,
            is_foreign and tag not in _INTEGRATION_POINT_TAGS,
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(open_element)
        if raw_attributes.endswith("/") if is_foreign else tag in _VOID_TAGS:
            self._close_from(len(self._stack) - 1)
        return open_element

    def _close_before(self, tag: str) -> None:
        """Close any open elements that cannot contain this tag."""
        while tag in _CLOSED_BY_START and self._close(*_CLOSED_BY_START[tag]):
            pass
        if tag in _BLOCK_TAGS:
            self._close(("p",), _BLOCK_SCOPE_TAGS)
        if tag in _HEADING_TAGS and self._stack[-1].tag in _HEADING_TAGS:
            self._close_from(len(self._stack) - 1)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, target_tags: Collection[str], scope_tags: Collection[str]) -> bool:
        depth = len(self._stack) - 1
        if self._stack[depth].tag not in target_tags:
            depth = self._innermost(target_tags)
            if not depth or depth < self._innermost(scope_tags):
                return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, _, record, *_ = self._stack.pop()
            self._depths[tag].pop()
            if record:
                record.update(
                    size=len(self.elements) - record["place"], text_end=len(self.text)
                )
