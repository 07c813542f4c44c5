"""Split an HTML page into visible text blocks, annotated with metadata from the markup."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones, ordered from boilerplate (FURNITURE) to the strongest signal of article content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML tags grouped by role.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    """nav menu header footer aside form dialog button select label template svg canvas audio video
    object""".split()
)
# Keywords in a class, id or ARIA role that commonly indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager search header
    masthead topbar banner footer contentinfo copyright sidebar aside complementary widget related
    share sharing social notice alert cookie cookies consent gdpr dialog modal popup newsletter
    subscribe signup ad ads advert adverts advertisement promo sponsor sponsored comment comments
    reply replies""".split()
)
_CONTENT_KEYWORDS = frozenset("main content article post entry story".split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_KEYWORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|[A-Z]?[a-z]+|[A-Z]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse very long decimal integers, and none of them is a valid code point.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block and its page zone.

    Blocks with the same ``path`` have equivalent DOM paths, and those with the same ``kind`` also
    share a parent. Both are 0-based IDs within the page.
    """

    text: str
    zone: int
    path: int
    kind: int
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    zone: int = UNMARKED
    title_zone: int = UNMARKED
    is_link: bool = False
    block_tag: str = ""
    block_number: int = 0
    parent_number: int = 0
    path: int = 0


def extract_blocks(page: str | None) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    blocks, path_ids, kind_ids = [], {}, {}
    for fragments in _iter_block_fragments(
        _OVERSIZED_CHARREF_PATTERN.sub("�", page or "")
    ):
        content = [fragment for fragment in fragments if fragment[1].zone != FURNITURE]
        if any(not text.isspace() for text, _ in content):
            fragments = content
        text = " ".join("".join([text for text, _ in fragments]).split())
        if not text:
            continue
        element = next(element for text, element in fragments if not text.isspace())
        n_link_chars = sum(
            [len(text.strip()) for text, element in fragments if element.is_link]
        )
        is_title = element.block_tag == "h1"
        is_prose = is_title or (
            element.zone > UNMARKED and element.block_tag in _PROSE_TAGS
        )
        zone = (
            element.zone if is_prose or 3 * n_link_chars < 2 * len(text) else FURNITURE
        )
        path_id = path_ids.setdefault(element.path, len(path_ids))
        kind_id = kind_ids.setdefault((path_id, element.parent_number), len(kind_ids))
        blocks.append(Block(text, zone, path_id, kind_id, is_title))
    return blocks


def _iter_block_fragments(page: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's (text, element) fragments, tolerating missing or unmatched end tags."""
    stack = [_Element()]
    open_counts = Counter()
    fragments = []
    position = 0
    after_break = False
    for markup in _MARKUP_PATTERN.finditer(page):
        if text := html.unescape(page[position : markup.start()]):
            fragments.append((text, stack[-1]))
            after_break = after_break and text.isspace()
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if fragments and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            yield fragments
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1]))
            after_break = True
        elif is_end_tag:
            closed_tag = None
            while open_counts[tag] and closed_tag != tag:
                closed_tag = stack.pop().tag
                open_counts[closed_tag] -= 1
        elif (
            tag in _BLOCK_TAGS
            and tag != "hr"
            or tag not in _VOID_TAGS
            and not _is_self_closing(attributes)
        ):
            while (tag in _BLOCK_TAGS and stack[-1].block_tag == "p") or (
                tag in _IMPLICITLY_CLOSED_TAGS
                and tag in (stack[-1].tag, stack[-1].block_tag)
            ):
                open_counts[stack.pop().tag] -= 1
            stack.append(_create_child_element(stack[-1], tag, attributes, position))
            open_counts[tag] += 1
    if text := html.unescape(page[position:]):
        fragments.append((text, stack[-1]))
    yield fragments


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _create_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    zone, title_zone = parent.zone, parent.title_zone
    if tag == "main" and "hidden" not in keywords:
        zone = title_zone = max(zone, MAIN)
    elif (
        tag in _BOILERPLATE_TAGS
        or "hidden" in keywords
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        # A header inside the article contains its title, so preserve the title zone.
        is_article_header = title_zone > UNMARKED and (
            tag == "header" or "header" in keywords
        )
        zone = FURNITURE
        title_zone = title_zone if is_article_header else FURNITURE
    elif tag == "h1":
        zone = title_zone
    elif zone != FURNITURE and tag == "article":
        zone = title_zone = ARTICLE
    elif (
        zone == UNMARKED
        and tag in ("div", "section", "td")
        and not keywords.isdisjoint(_CONTENT_KEYWORDS)
    ):
        zone = title_zone = MAIN
    is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
    if tag in _BLOCK_TAGS:
        path = zlib.crc32(
            " ".join([f"/{tag}", *sorted(keywords)]).encode(), parent.path
        )
        return _Element(
            tag, zone, title_zone, is_link, tag, element_id, parent.block_number, path
        )
    return _Element(tag, zone, title_zone, is_link, *parent[4:])


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return an element's class, id, role and itemprop keywords, plus ``hidden`` if not visible."""
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            keywords |= {word.lower() for word in _KEYWORD_PATTERN.findall(value)} - {
                "hidden"
            }
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            keywords.add("hidden")
    return keywords
