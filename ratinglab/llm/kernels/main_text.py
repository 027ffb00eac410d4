"""Main-text extraction: hash DOM subtrees to detect site templates, then strip boilerplate."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Set
from typing import NamedTuple

import pyarrow as pa

from ratinglab.llm.kernels.subtrees import Block, Element, parse, hash_dom_path

# Tags and class/id/role keywords that indicate boilerplate. A name matches only if all its other
# words are neutral, so `ad-slot` matches and `has-sidebar` does not.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons container form item left links list main posts"
    " reader right section site slot stories top unit user wrap wrapper".split()
)
# Tag groups: main-content landmarks, headings, body text and generic containers.
LANDMARK_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table td th ul".split()
)
CONTAINER_TAGS = frozenset(["div", "section"])

# Minimum combined length for two or more paragraphs to count as an article body rather than a lead.
MIN_BODY_CHARS = 300

_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none", re.IGNORECASE
)
_PAGE_HASHES_TYPE = pa.struct(
    [("article", pa.int64()), ("subtrees", pa.list_(pa.int64()))]
)
_EXTRACTED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("n_template_blocks", pa.int64())]
)


class _ParagraphGroup(NamedTuple):
    """Paragraphs that share a container element (`holder`) and the same markup."""

    holder: Element
    shape: int
    blocks: list[Block]

    @property
    def is_body(self) -> bool:
        return len(self.blocks) > 1 and _count_chars(self.blocks) >= MIN_BODY_CHARS

    @property
    def place(self) -> int:
        return hash_dom_path(self.holder) ^ self.shape


def subtree_hashes(pages: pa.Array, use_cues: bool) -> pa.StructArray:
    """Return each page's near-duplicate key and the hashes of its subtrees and body location."""
    rows = []
    for html in pages:
        elements, blocks = parse(html.as_py())
        _, _, body = _find_article(
            elements, _remove_boilerplate(elements, blocks) if use_cues else blocks
        )
        hashes = {node.content for node in elements[1:]} | {
            node.shape for node in elements[1:]
        }
        longest = max(body.blocks, key=lambda block: len(block.text), default=None)
        article_hash = longest.owner.content if longest else elements[0].content
        rows.append(
            (article_hash, [*hashes, body.place] if body.is_body else [*hashes])
        )
    return pa.array(rows, _PAGE_HASHES_TYPE)


def main_texts(
    pages: pa.Array, common: pa.Array, fixed: pa.Array, use_cues: bool
) -> pa.Array:
    """Return each page's main text and template block count, given its host's template hashes."""
    rows = (
        _extract_main_text(
            html.as_py(),
            set(common_hashes.as_py() or ()),
            set(fixed_hashes.as_py() or ()),
            use_cues,
        )
        for html, common_hashes, fixed_hashes in zip(pages, common, fixed, strict=True)
    )
    return pa.array(list(rows), _EXTRACTED_TEXT_TYPE)


def _extract_main_text(
    html: str, common: Set[int], fixed: Set[int], use_cues: bool
) -> tuple[str, int]:
    elements, blocks = parse(html)
    candidates = _remove_boilerplate(elements, blocks, fixed) if use_cues else blocks
    page_specific = [block for block in candidates if block.owner.content not in fixed]
    article, headline, body = _find_article(elements, page_specific, common)
    article_nodes = _collect_descendants(elements, [article])
    protected = _collect_ancestors(
        [article, headline, *(block.owner for block in body.blocks)]
    )

    # If most of the article recurs on other pages, treat it as a near-duplicate, not a template.
    body_nodes = _collect_descendants(elements, [body.holder])
    n_specific, n_total = (
        _count_chars(b for b in subset if b.owner in body_nodes)
        for subset in (page_specific, candidates)
    )
    duplicate_nodes = (
        body_nodes if 2 * n_specific < n_total and body.holder.parent else ()
    )

    def is_template(element: Element) -> bool:
        if element not in article_nodes:
            return element.content in common or element.shape in common
        if element.content in fixed:
            return element not in duplicate_nodes
        return element.parent in protected and _is_embedded_boilerplate(
            element, body, common, fixed
        )

    template = _collect_descendants(
        elements, (e for e in elements if e not in protected and is_template(e))
    )

    def is_content(block: Block) -> bool:
        if block.owner in article_nodes:
            return (
                not block.is_links
                or block.owner.tag == "p"
                or block.owner.tag in HEADING_TAGS
            )
        is_prose = block.owner.tag in TEXT_TAGS and not block.is_links
        return is_prose and article.tag not in LANDMARK_TAGS

    texts = (
        block.text
        for block in candidates
        if block.owner not in template and is_content(block)
    )
    return "\n".join(texts), sum(block.owner in template for block in blocks)


def _is_embedded_boilerplate(
    element: Element, body: _ParagraphGroup, common: Set[int], fixed: Set[int]
) -> bool:
    """Return whether an in-article container has recurring markup with varying text, e.g. an ad.

    Only containers with a class, id or role qualify. Real article content has its own heading,
    list or similar element. If it has only paragraphs, it is a section or sits alongside the
    body's container.
    """
    if (
        element.tag not in CONTAINER_TAGS
        or element.shape not in common
        or not _ATTRIBUTE_PATTERN.search(element.attributes)
    ):
        return False
    children = [
        child
        for child in element.children
        if isinstance(child, Element) and child.n_chars
    ]
    tags = {child.tag for child in children if child.content not in fixed}
    if element.tag == "section":
        return bool(tags) and tags <= {"article", "div"}
    if tags == {"p"}:
        return element.parent is body.holder and element.shape in fixed
    return not tags & (TEXT_TAGS | HEADING_TAGS)


def _find_article(
    elements: list[Element], blocks: list[Block], common: Set[int] = frozenset()
) -> tuple[Element, Element | None, _ParagraphGroup]:
    """Return (article, headline, body), where article is the smallest element enclosing both.

    The body is the first paragraph group after the headline that is long enough or is in the
    site's usual body location. This stops a longer comment thread from displacing the article.
    """
    headline, following = _find_headline(blocks)
    scope = _collect_descendants(elements, [_find_landmark(headline) or elements[0]])
    following = {
        block for block in _filter_prose(following) if block.owner in scope
    } or {*_filter_prose(following)}
    groups = [
        group
        for group in _group_paragraphs(blocks)
        if not following or following.intersection(group.blocks)
    ]
    if not groups:
        return (
            _find_landmark(headline) or elements[0],
            headline,
            _ParagraphGroup(elements[0], 0, []),
        )
    body = next(
        (group for group in groups if group.is_body or group.place in common), None
    )
    if body is None:
        body = max(groups, key=lambda group: _count_chars(group.blocks))
        later_groups = (
            group
            for group in groups[groups.index(body) + 1 :]
            if group.blocks[0].owner.tag == "p"
        )
        body = next(later_groups, body) if headline and len(body.blocks) == 1 else body
    ancestors = _collect_ancestors([headline or elements[0]]) & _collect_ancestors(
        [body.blocks[0].owner]
    )
    article = max(
        ancestors & _collect_ancestors([body.blocks[-1].owner]),
        key=lambda node: node.depth,
    )
    # A section headed only by an h2 is one of several in the article, so use its parent.
    if article.tag == "section" and headline.tag == "h2":
        article = article.parent
    landmark = _find_landmark(
        article if headline else body.blocks[0].owner, ["article"]
    )
    return landmark or article, headline, body


def _group_paragraphs(blocks: list[Block]) -> list[_ParagraphGroup]:
    """Group prose by container and markup, in page order. One-paragraph wrappers count as markup."""
    groups = defaultdict(list)
    for block in _filter_prose(blocks):
        container, shape = block.owner, 0
        while container.parent and (
            container.n_chars == len(block.text) or container.tag == "p"
        ):
            container, shape = container.parent, container.shape
        groups[container, shape].append(block)
    return [_ParagraphGroup(*key, paragraphs) for key, paragraphs in groups.items()]


def _find_headline(blocks: list[Block]) -> tuple[Element | None, list[Block]]:
    """Return the headline and the blocks from it onward.

    Picks the first highest-level heading followed by at least `MIN_BODY_CHARS` of prose, falling
    back to the one followed by the most prose.
    """
    tags = [None if block.is_links else block.owner.tag for block in blocks]
    for level in ("h1", "h2"):
        starts = [i for i, tag in enumerate(tags) if tag == level]
        if starts:
            spans = zip(starts, [*starts[1:], None], strict=True)
            char_counts = {
                i: min(_count_chars(_filter_prose(blocks[i:end])), MIN_BODY_CHARS)
                for i, end in spans
            }
            start = max(char_counts, key=char_counts.get)
            return blocks[start].owner, blocks[start:]
    return None, blocks


def _remove_boilerplate(
    elements: list[Element], blocks: list[Block], fixed: Set[int] = frozenset()
) -> list[Block]:
    """Drop blocks inside boilerplate elements, ignoring cues that would remove the main content."""
    flagged = [node for node in elements if _is_boilerplate(node)]
    boilerplate = _collect_descendants(elements, flagged)
    page_specific = [block for block in blocks if block.owner.content not in fixed]
    headline, following = _find_headline(
        [block for block in page_specific if block.owner not in boilerplate]
    )
    if not (headline and _filter_prose(following)):
        longest = max(
            (group.blocks for group in _group_paragraphs(page_specific)),
            key=_count_chars,
            default=[],
        )
        if _count_chars(longest) > 4 * _count_chars(_filter_prose(following)):
            boilerplate = _collect_descendants(
                elements, set(flagged) - _collect_ancestors(b.owner for b in longest)
            )
    return [block for block in blocks if block.owner not in boilerplate]


def _is_boilerplate(element: Element) -> bool:
    cues = {element.tag} & BOILERPLATE_TAGS
    if element.attributes:
        if _HIDDEN_PATTERN.search(element.attributes):
            return True
        for name in " ".join(_ATTRIBUTE_PATTERN.findall(element.attributes)).split():
            words = {
                word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(name)
            } - NEUTRAL_WORDS
            cues |= words if words <= BOILERPLATE_WORDS else set()
    if cues == {"header"}:
        return not _find_landmark(element)
    return bool(
        cues
        or (element.tag == "article" and _find_landmark(element.parent, ["article"]))
    )


def _find_landmark(
    element: Element | None, tags: Iterable[str] = LANDMARK_TAGS
) -> Element | None:
    while element and element.tag not in tags:
        element = element.parent
    return element


def _collect_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    descendants = set(roots)
    for element in elements if descendants else ():
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _collect_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors = set()
    for element in elements:
        while element is not None and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _filter_prose(blocks: Iterable[Block]) -> list[Block]:
    return [
        block
        for block in blocks
        if not block.is_links and block.owner.tag not in HEADING_TAGS
    ]


def _count_chars(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)
