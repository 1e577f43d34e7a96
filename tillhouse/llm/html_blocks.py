"""Parse an HTML page into blocks of visible text annotated with markup features."""

import marshal
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import zstandard

from tillhouse.llm.arrays import lengths_to_offsets

# Block-level elements, void elements, and elements whose content is ignored.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id tokens that mark an element as boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_ASIDE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

_DICTIONARY_BYTES, _COMPRESSION_LEVEL = 2**19, 6


class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``slot`` is a hash of the element's tag and class path, so a given position in a site's
    template has the same slot on every page.
    """

    def __init__(self, tag: str, parent: "Element | None", first: int):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.block = self if tag in _BLOCK_TAGS or parent is None else parent.block
        self.slot = parent.slot if parent else 0
        self.mark = parent.mark if parent else UNMARKED
        self.is_link = tag == "a" or bool(parent and parent.is_link)
        self.may_wrap = False
        self.is_unread = tag in _IGNORED_TAGS or bool(parent and parent.is_unread)


class Block(NamedTuple):
    """A text block with character references decoded and whitespace collapsed."""

    text: str
    element: Element
    is_links: bool
    is_aside: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections and character references with thousands of digits.
    parser.feed(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!_[")))
    return parser.finish()


class PageCodec:
    """Serializes and compresses parsed pages for scratch tables, so each is parsed only once.

    Individual pages compress poorly, so ``sample_pages`` are used as a compression dictionary. The
    samples affect only the compressed size, never the decoded result.
    """

    def __init__(self, sample_pages: Iterable[str]):
        self._examples = b"".join(
            map(_serialize_page, map(parse_blocks, sample_pages))
        )[:_DICTIONARY_BYTES]

    def packer(self) -> Callable[[list[Block]], bytes]:
        """Return a function that serializes and compresses pages, for use within a single task."""
        compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, self._dictionary())
        return lambda page: compressor.compress(_serialize_page(page))

    def unpacker(self) -> Callable[[bytes], list[Block]]:
        """Return the inverse of :meth:`packer`. Parser-only state is not restored."""
        decompressor = zstandard.ZstdDecompressor(self._dictionary())
        return lambda compressed: _deserialize_page(decompressor.decompress(compressed))

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(
            self._examples, zstandard.DICT_TYPE_RAWCONTENT
        )


def _serialize_page(page: list[Block]) -> bytes:
    element_ids, elements = {None: 0}, []
    for block in page:
        path, element = [], block.element
        while element not in element_ids:
            path.append(element)
            element = element.parent
        for e in reversed(path):
            element_ids[e] = len(element_ids)
            elements.append(
                (e.tag, element_ids[e.parent], e.first, e.end, e.slot, e.mark)
            )
    blocks = [(b.text, element_ids[b.element], b.is_links, b.is_aside) for b in page]
    # Marshal version 2 has no back-references, so content shared by pages serializes identically.
    return marshal.dumps((elements, blocks), 2)


def _deserialize_page(serialized: bytes) -> list[Block]:
    (element_rows, blocks), elements = marshal.loads(serialized), [None]
    for tag, parent_id, first, end, slot, mark in element_rows:
        elements.append(element := Element(tag, elements[parent_id], first))
        element.end, element.slot, element.mark = end, slot, mark
    return [
        Block(text, elements[element_id], *flags) for text, element_id, *flags in blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._top = Element("", None, 0)
        self._open_tags = Counter()
        self._blocks: list[Block] = []
        self._asides: list[Element] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_data(self, data: str) -> None:
        if not self._top.is_unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._top.is_link else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS and not (
            self._top.is_unread and not self._top.block.is_unread
        ):
            self._end_block()
            while (
                open_tag := self._top.block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        element = self._top = Element(tag, self._top, len(self._blocks))
        self._open_tags[tag] += 1
        attributes = {name: value or "" for name, value in attrs}
        if attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            element.is_unread = tag not in ("html", "body")
        if tag in _BLOCK_TAGS:
            self._describe(element, attributes)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._top
            if element.block is element:
                self._end_block()
            element.end, self._top = len(self._blocks), element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def finish(self) -> list[Block]:
        # Match browser behavior: an unterminated tag or comment consumes the rest of the page.
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            self.close()
        while self._top.parent:
            self.handle_endtag(self._top.tag)
        self._end_block()
        blocks, self._top.end = self._blocks, len(self._blocks)
        sizes = np.array(
            [len(block.text) * (not block.is_links) for block in blocks], np.int64
        )
        char_offsets = lengths_to_offsets(sizes)
        non_aside_chars = sizes[~self._within(self._asides)].sum()
        h1_offsets = lengths_to_offsets([block.element.tag == "h1" for block in blocks])

        def wraps_article(aside: Element) -> bool:
            """Check if a form, or a class like ``has-sidebar``, wraps the headline and its text."""
            first, end = aside.first, aside.end
            has_more_text = char_offsets[end] - char_offsets[first] > non_aside_chars
            return (
                aside.may_wrap and h1_offsets[end] > h1_offsets[first] and has_more_text
            )

        is_aside = self._within(filterfalse(wraps_article, self._asides)).tolist()
        return [
            Block(*b[:3], True) if aside else b for b, aside in zip(blocks, is_aside)
        ]

    def _within(self, elements: Iterable[Element]) -> np.ndarray:
        is_within = np.zeros(len(self._blocks), bool)
        for element in elements:
            is_within[element.first : element.end] = True
        return is_within

    def _describe(self, element: Element, attributes: dict[str, str]) -> None:
        tag, role = element.tag, attributes.get("role")
        raw_tokens = _NAME_TOKEN_PATTERN.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        tokens = (
            {token.lower() for token in raw_tokens}
            if tag not in ("html", "body")
            else set()
        )
        # Article sections have unique ids, so omit the id from the hash if a section has no class.
        slot_tokens = (
            () if tag == "section" and "class" not in attributes else sorted(tokens)
        )
        element.slot = zlib.crc32(" ".join([tag, *slot_tokens]).encode(), element.slot)
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            element.mark = IN_ARTICLE
        elif "main" in (tag, role):
            element.mark = max(element.mark, IN_MAIN)
        is_in_content = element.mark != UNMARKED or tokens & _ARTICLE_WORDS
        is_site_header = (tag == "header" or "header" in tokens) and not is_in_content
        if is_site_header or tag in _ASIDE_TAGS or role in _ASIDE_ROLES:
            self._asides.append(element)
        elif tag == "form" or tokens & _ASIDE_WORDS:
            element.may_wrap = True
            self._asides.append(element)

    def _end_block(self) -> None:
        if self._parts and not self._top.is_unread:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    Block(text, self._top.block, 2 * self._link_chars > len(text))
                )
            self._parts, self._link_chars = [], 0
