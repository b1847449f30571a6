"""A lenient HTML parser that builds a tree of elements and text nodes."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit blocks of text. All other elements are inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The root element represents all three, whether or not their tags appear in the page.
_ROOT_TAGS = frozenset({"html", "head", "body"})

# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# As in browsers, elements that would nest deeper than this become siblings.
_MAX_DEPTH = 256

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>
              .*?(?:</\1\s*>|\Z)
            | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})(?:>|\Z)
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Numeric character references that are too long to be valid and may exceed Python's int digit limit.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``content`` holds its decoded text and child elements in document order."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    content: list[Element | str] = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Parse a page and return its elements in document order, starting with the body.

    Comments, scripts, styles and the title are skipped. Missing end tags are inferred, unmatched
    end tags are ignored, and a ``<`` that does not start a tag is treated as text.
    """
    elements = [Element("body", {}, None)]
    open_elements = elements.copy()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            open_elements[-1].content.append(
                _decode_entities(html[position : match.start()])
            )
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _ROOT_TAGS:
            continue
        if match["closes"]:
            _close_element(
                open_elements, HEADING_TAGS if tag in HEADING_TAGS else {tag}, ()
            )
            continue

        if tag in BLOCK_TAGS:
            _close_element(open_elements, {"p"}, BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            _close_element(open_elements, *_IMPLIED_END_TAGS[tag])
        del open_elements[_MAX_DEPTH:]
        raw_attributes = match["attributes"]
        attribute_pairs = _ATTRIBUTE_PATTERN.findall(raw_attributes)
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        elements.append(Element(tag, attributes, open_elements[-1]))
        open_elements[-1].content.append(elements[-1])
        is_self_closing = tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if not is_self_closing:
            open_elements.append(elements[-1])
    open_elements[-1].content.append(_decode_entities(html[position:]))
    return elements


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _close_element(
    open_elements: list[Element], tags: Container[str], scope_tags: Container[str]
) -> None:
    """Close the innermost open element in ``tags``, stopping the search at any of ``scope_tags``."""
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth].tag in tags:
            del open_elements[depth:]
            return
        if open_elements[depth].tag in scope_tags:
            return
