"""Extract the main content of a web page using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Article content has many characters per tag and little link text; menus and teasers are the
opposite. The element with the highest sum of child densities is the core of the article, and the
minimum density on its path to the body is the threshold for including other elements.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse

# Density alone cannot distinguish notices or user comments from article text, but most pages mark
# them with these tags, ARIA roles, or class/id keywords.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav search select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget""".split()
)
# A header is also boilerplate, unless it is inside the article or its class/id has one of these.
_ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block tags that can be part of an article but never the whole article.
_CONTENT_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figure li ol p pre table tbody thead tr ul".split()
)

# Block tags that often hold link lists, such as share buttons and related articles.
_CONTAINER_TAGS = frozenset("div dl ol section table td ul".split())

# Score multiplier for elements inside a labelled article, or with both h1 and p children.
_LABEL_WEIGHT = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, without markup or boilerplate.

    The full HTML is processed. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined with newlines in document order. A single ``br``
    is whitespace, and two consecutive ones end a block. Density ties go to the earlier element.
    Invalid UTF-8 bytes are replaced with U+FFFD.

    Null pages, empty pages and pages without an article produce an empty string. All rows are
    preserved, including duplicates, and an existing ``text`` column is overwritten. No shuffle is
    required.
    """

    def extract_batch(html_array: pa.Array) -> Columns:
        html_bytes = html_array.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                extract_article_text(html.decode(errors="replace"))
                for html in html_bytes
            ]
        }

    return add_text_columns(pages, "html", extract_batch, "text string")


def extract_article_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    page = _Page(parse(html))
    text = "".join(
        fragment for element in page.article() for fragment in page.pieces(element)
    )
    blocks = (" ".join(block.split()) for block in re.split(r"\n|\r\s*\r", text))
    return "\n".join(filter(None, blocks))


@dataclass(slots=True)
class ElementCounts:
    """Character and tag counts for an element's subtree, in total and for links only."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    def density(self, page_link_ratio: float) -> float:
        """Return characters per tag, boosted when links are rare. Zero divisors count as 1."""
        if not self.chars:
            return 0.0
        chars, tags = self.chars, max(self.tags, 1)
        link_weight = chars / max(chars - self.link_chars, 1) * self.link_chars
        base = math.log(link_weight + page_link_ratio * chars + math.e)
        inverse_link_ratio = (
            chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return chars / tags * math.log(inverse_link_ratio, base)


class _Page:
    """A parsed page with per-element densities, a core element and a density threshold."""

    def __init__(self, elements: list[Element]) -> None:
        self._counts = {element: ElementCounts() for element in elements}
        self._own_chars: dict[Element, int] = dict.fromkeys(elements, 0)
        self._landmarks: dict[Element, set[str]] = {
            element: set() for element in elements
        }
        for element in reversed(elements):
            self._count(element)
        self._whole = self._counts[elements[0]]
        self._link_share = max(self._whole.link_chars, 1) / max(self._whole.chars, 1)
        self._density = {
            e: counts.density(self._link_share) for e, counts in self._counts.items()
        }

        # Map each non-boilerplate element to its enclosing labelled article, if any.
        self._articles: dict[Element, Element | None] = {elements[0]: None}
        for element in elements[1:]:
            if element.parent in self._articles and not self._is_furniture(element):
                parent_article = self._articles[element.parent]
                self._articles[element] = (
                    element if _is_article(element) else parent_article
                )

        self._core = max(self._articles, key=self._merit)
        self._threshold = min(
            self._density[element] for element in _iter_self_and_ancestors(self._core)
        )

    def article(self) -> list[Element]:
        """Return the ``article`` enclosing the core, or else the core and its related siblings."""
        labelled_article = self._articles[self._core]
        if labelled_article is not None and labelled_article.tag == "article":
            return [labelled_article]
        core = next(
            element
            for element in _iter_self_and_ancestors(self._core)
            if element.tag not in _CONTENT_TAGS
        )
        parts = [core]
        for current in list(_iter_self_and_ancestors(core))[:-1]:
            siblings = self._children(current.parent)
            preceding = siblings[: siblings.index(current)]
            following = siblings[len(preceding) + 1 :]
            title = self._missing_title(preceding, parts)
            parts[:0] = [
                sibling
                for sibling in preceding
                if sibling is title or self._continues(sibling, current)
            ]
            parts += [
                sibling for sibling in following if self._continues(sibling, current)
            ]
        return parts

    def pieces(self, element: Element) -> Iterator[str]:
        """Yield the text fragments of a subtree, with LF for block boundaries and CR for ``br``."""
        separator = "\n" if element.tag in BLOCK_TAGS else ""
        yield "\r" if element.tag == "br" else separator
        if element in self._articles and not self._is_link_list(element):
            for child in element.content:
                if isinstance(child, str):
                    yield child.replace("\n", " ").replace("\r", " ")
                else:
                    yield from self.pieces(child)
        yield separator

    def _count(self, element: Element) -> None:
        """Finalize an element's counts and add them to its parent. Call on children first."""
        counts = self._counts[element]
        parent = element.parent
        n_chars = sum(
            len(child.strip()) for child in element.content if isinstance(child, str)
        )
        counts.chars += n_chars
        self._own_chars[element] += n_chars
        is_link = element.tag in ("button", "select") or "href" in element.attributes
        if is_link:
            counts.link_chars = counts.chars
        if element.tag in ("h1", "main", "article"):
            self._landmarks[element].add(element.tag)
        if parent is not None:
            parent_counts = self._counts[parent]
            parent_counts.chars += counts.chars
            parent_counts.link_chars += counts.link_chars
            parent_counts.tags += counts.tags + 1
            parent_counts.link_tags += counts.link_tags + is_link
            self._landmarks[parent] |= self._landmarks[element]
            if element.tag not in BLOCK_TAGS and not is_link:
                self._own_chars[parent] += self._own_chars[element]

    def _children(self, element: Element) -> list[Element]:
        """Return the non-boilerplate child elements."""
        return [child for child in element.content if child in self._articles]

    def _merit(self, element: Element) -> float:
        """Score an element by summing its child densities, counting inline text as one more child.

        Children that start with a link, such as teasers and attributed comments, are excluded.
        """
        if element.tag not in BLOCK_TAGS and self._own_chars[element]:
            return 0.0
        children = self._children(element)
        blocks = (
            child
            for child in children
            if child.tag in BLOCK_TAGS or not self._own_chars[child]
        )
        inline_density = ElementCounts(self._own_chars[element]).density(
            self._link_share
        )
        total = inline_density + sum(
            self._density[block] for block in blocks if not _is_link_teaser(block)
        )
        is_labelled = self._articles[element] or {"h1", "p"} <= {
            child.tag for child in children
        }
        return total * (_LABEL_WEIGHT if is_labelled else 1)

    def _is_furniture(self, element: Element) -> bool:
        attributes = element.attributes
        landmarks = self._landmarks[element]
        if (
            element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True

        # A form, or a class such as "sidebar-left", may also wrap the whole article.
        is_large = 2 * self._counts[element].chars > self._whole.chars
        if "main" in landmarks or (
            "h1" in landmarks and (is_large or "article" in landmarks)
        ):
            return False
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _LAYOUT_MODIFIER_PATTERN.sub("", class_and_id)
            )
        }
        if element.tag == "form" or tokens & _BOILERPLATE_KEYWORDS:
            return True
        is_in_article = self._articles[element.parent] or tokens & _ARTICLE_KEYWORDS
        return (element.tag == "header" or "header" in tokens) and not is_in_article

    def _is_mostly_links(self, element: Element) -> bool:
        return 2 * self._counts[element].link_chars >= self._counts[element].chars

    def _is_link_list(self, element: Element) -> bool:
        is_sparse = self._density[element] <= self._threshold
        return (
            element.tag in _CONTAINER_TAGS
            and is_sparse
            and self._is_mostly_links(element)
        )

    def _missing_title(
        self, preceding: list[Element], parts: list[Element]
    ) -> Element | None:
        """Find a title if ``parts`` has none: the last preceding ``h1``, or an adjacent heading."""
        if any("h1" in self._landmarks[part] for part in parts):
            return None
        candidates = [
            sibling for sibling in preceding[-1:] if sibling.tag in HEADING_TAGS
        ]
        candidates += [
            sibling for sibling in preceding if "h1" in self._landmarks[sibling]
        ]
        return next(
            (
                candidate
                for candidate in reversed(candidates)
                if not self._is_mostly_links(candidate)
            ),
            None,
        )

    def _continues(self, sibling: Element, part: Element) -> bool:
        """Return whether ``sibling`` is dense enough and belongs to the same article as ``part``.

        Inside labelled content, every dense sibling qualifies. Elsewhere it could be unlabelled
        boilerplate, so it must be another section, have the same tag and attributes as ``part``,
        or be a content block under the same title.
        """
        if self._density[sibling] < self._threshold or self._is_mostly_links(sibling):
            return False
        if (
            self._articles[part.parent] is not None
            or sibling.tag == part.tag == "section"
        ):
            return True
        if sibling.tag in _CONTENT_TAGS:
            return "h1" in self._landmarks[part.parent] - self._landmarks[part]
        has_attributes = bool(part.attributes)
        return has_attributes and (sibling.tag, sibling.attributes) == (
            part.tag,
            part.attributes,
        )


def _is_article(element: Element) -> bool:
    return not {element.tag, element.attributes.get("role")}.isdisjoint(
        ["article", "main"]
    )


def _is_link_teaser(element: Element) -> bool:
    """Return whether the element has block children and starts with a link outside a paragraph."""
    if not any(
        isinstance(child, Element) and child.tag in BLOCK_TAGS
        for child in element.content
    ):
        return False
    node: Element | str | None = element
    while isinstance(node, Element) and node.tag != "p":
        if "href" in node.attributes:
            return True
        non_blank_children = (
            child
            for child in node.content
            if isinstance(child, Element) or child.strip()
        )
        node = next(non_blank_children, None)
    return False


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
