"""Parses HTML into a tree of block elements and hashes every subtree."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag groups: inline tags, tags treated as empty, and tags whose end tag may be omitted
# before a sibling in the same group.
INLINE_TAGS = frozenset(
    "a abbr acronym area b bdi bdo big cite code data del dfn em embed font i img input ins kbd"
    " label link mark meta nobr output param picture q rp rt ruby s samp small source span strike"
    " strong sub sup time track tt u var wbr".split()
)
EMPTY_TAGS = frozenset("base body br col head hr html".split())
SIBLING_GROUPS = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "option": "option",
}

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<svg(?=[\s>])[^>]*(?<!/)>[^<]*(?:<(?!/?svg)[^<]*)*</svg\s*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+")
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)[0-9]{9,}")


class Element:
    """A block element. `content` hashes its subtree including text; `shape` hashes markup only."""

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.depth = parent.depth + 1 if parent else 0
        self.content = self.shape = self.n_chars = 0


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    owner: Element
    text: str
    is_links: bool


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the root and all elements containing text (parents first), and blocks in page order."""
    current = Element("", "", None)
    elements = [current]
    blocks = []
    open_tags = Counter()
    fragments, n_link_chars, in_link = [], 0, False
    parts = iter([*_MARKUP_PATTERN.split(html), None, "/", "html", ""])
    for text, _, closing, tag, attributes in zip(*[parts] * 5, strict=True):
        if text:
            fragments.append(_unescape_html(text))
            n_link_chars += in_link * len(fragments[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing
        if tag is None or tag in INLINE_TAGS:
            continue
        if fragments and (block_text := " ".join("".join(fragments).split())):
            blocks.append(
                Block(current, block_text, 2 * n_link_chars > len(block_text))
            )
            current.children.append(block_text)
        fragments, n_link_chars = [], 0
        if (
            tag in EMPTY_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            continue
        n_after_close = open_tags[tag] - 1
        while (
            (open_tags[tag] > n_after_close >= 0)
            if closing
            else _is_implicitly_closed(current.tag, tag)
        ):
            open_tags[current.tag] -= 1
            current, in_link = current.parent, False
        if not closing:
            current = Element(tag, attributes, current)
            current.parent.children.append(current)
            elements.append(current)
            open_tags[tag] += 1
    for element in reversed(elements):
        _hash_subtree(element)
    return [node for node in elements if node.n_chars or node.parent is None], blocks


def hash_dom_path(element: Element) -> int:
    """Hash an element's location (depth and normalized start tag), ignoring its content."""
    return (
        xxh3_64_intdigest(f"{element.depth}{_normalize_start_tag(element)}".encode())
        >> 1
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integers, so numeric references are truncated to eight digits, which
    is still outside the Unicode range.
    """
    if "&#" in text:
        text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", text
        )
    return unescape(text)


def _normalize_start_tag(element: Element) -> str:
    """Return the tag with its class and id, stripping page-specific numbers as in `post-17`."""
    names = element.attributes and "".join(
        _ATTRIBUTE_PATTERN.findall(element.attributes)
    )
    return f"<{element.tag} {_NUMERIC_SUFFIX_PATTERN.sub('', names)}>"


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    group = SIBLING_GROUPS.get(open_tag)
    ends_row = next_tag == "tr" and (group == "td" or open_tag == "tr")
    is_sibling = group is not None and group == SIBLING_GROUPS.get(next_tag)
    return open_tag == "p" or ends_row or is_sibling


def _hash_subtree(element: Element) -> None:
    """Set an element's hashes from its children's. `shape` ignores how often a child repeats."""
    contents, shapes = [element.tag], set()
    for child in element.children:
        if isinstance(child, str):
            contents.append(child)
            element.n_chars += len(child)
        elif child.n_chars:
            contents.append(str(child.content))
            shapes.add(child.shape)
            element.n_chars += child.n_chars
    markup = f"{_normalize_start_tag(element)}{sorted(shapes)}"
    element.content = xxh3_64_intdigest("\n".join(contents).encode()) >> 1
    element.shape = xxh3_64_intdigest(markup.encode()) >> 1
