"""Detect and remove repeated text using a suffix array over the token stream of a host's pages."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import arrays
from tillhouse.llm.html_blocks import IN_ARTICLE, UNMARKED, Block, parse_blocks
from tillhouse.llm.words import hash_words

# Minimum repeat length: a one-word block, its two slot tokens and one from each adjacent block.
MIN_TOKENS = 5
# Fraction of a block's tokens that repeats must cover for the block to count as repeated.
MIN_COVERAGE = 0.8
# Text on at least this fraction and number of a host's pages is boilerplate, even in an article.
SITE_WIDE_SHARE = 0.6
SITE_WIDE_PAGES = 5
# Only site-wide text matters inside articles, so shards report less frequent text only on request.
REPORTED_SHARE = 0.1


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, using prefix doubling.

    Also returns the offsets of the intervals sharing that prefix. Positions ascend within each.
    """
    keys, prefix_length = tokens, 1
    while step := min(prefix_length, depth - prefix_length):
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step
    order = keys.argsort(kind="stable")
    return order, arrays.find_group_offsets(keys[order])


def count_pages(
    tokens: np.ndarray, pages: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the first position and page count of each distinct substring of ``length`` tokens."""
    order, offsets = suffix_array(tokens, length)
    is_within_page = _within_page_mask(pages, length)[order]
    order = order[is_within_page]
    intervals = arrays.offsets_to_list_indices(offsets)[is_within_page]
    first_per_page = arrays.find_group_offsets(intervals, pages[order])[:-1]
    group_offsets = arrays.find_group_offsets(intervals[first_per_page])
    return order[first_per_page[group_offsets[:-1]]], np.diff(group_offsets)


class PageStream:
    """Token stream of deduplicated pages from one host. Slot tokens delimit each block's words."""

    def __init__(
        self,
        host: str,
        pages: Sequence,
        parse: Callable[..., list[Block]] = parse_blocks,
    ):
        parsed = list(map(parse, pages))
        self._digests = list(map(page_digest, parsed))
        self._pages = dict(zip(self._digests, parsed))
        blocks = [block for page in self._pages.values() for block in page]
        self._page_bounds = arrays.lengths_to_offsets(
            list(map(len, self._pages.values()))
        )
        self._slots = np.array([block.element.slot for block in blocks], np.uint64)
        self._is_outside = np.array(
            [block.element.mark != IN_ARTICLE for block in blocks], bool
        )

        words, word_offsets = hash_words(
            pa.array([block.text for block in blocks], pa.string())
        )
        self._bounds = offsets = word_offsets + 2 * np.arange(len(word_offsets))
        self._tokens = tokens = np.empty(offsets[-1], np.uint64)
        tokens[arrays.concat_ranges(offsets[:-1] + 1, np.diff(word_offsets))] = words
        tokens[offsets[:-1]], tokens[offsets[1:] - 1] = self._slots, ~self._slots
        # The lowest bit distinguishes article text from a teaser that quotes it.
        tokens[:] = arrays.mix64(tokens) << 1 | self._is_outside.repeat(
            np.diff(offsets)
        )
        self._page_of = arrays.offsets_to_list_indices(offsets[self._page_bounds])

        self._empty = np.array([xxhash.xxh3_64_intdigest(host.encode())], np.uint64)
        self._substrings = self._empty.repeat(len(tokens))
        for shift in range(MIN_TOKENS):
            self._substrings = self._substrings * arrays.GOLDEN_RATIO_64 + np.roll(
                tokens, -shift
            )

    def intervals(self) -> list[np.ndarray]:
        """Return the hash, page count and in-article flag of each reported suffix array interval.

        The last entry is for the empty substring and holds the total page count.
        """
        substrings, page_counts, is_inside, is_reported = self._all_intervals()
        return [
            np.append(substrings[is_reported], self._empty.view(np.int64)),
            np.append(page_counts[is_reported], len(self._pages)),
            np.append(is_inside[is_reported], False),
        ]

    def unreported(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the intervals for the given ``hashes`` that :meth:`intervals` omits."""
        *columns, is_reported = self._all_intervals()
        mask = ~is_reported & np.isin(columns[0], hashes)
        return [column[mask] for column in columns]

    def _all_intervals(self) -> list[np.ndarray]:
        starts, page_counts = count_pages(self._tokens, self._page_of, MIN_TOKENS)
        outside_cumsum = arrays.lengths_to_offsets(self._tokens & 1)
        is_inside = outside_cumsum[starts + MIN_TOKENS] == outside_cumsum[starts]
        is_reported = ~is_inside | (page_counts >= REPORTED_SHARE * len(self._pages))
        return [
            self._substrings[starts].view(np.int64),
            page_counts,
            is_inside,
            is_reported,
        ]

    def blocks(self, repeats: np.ndarray, pages: np.ndarray) -> dict[str, np.ndarray]:
        """Return columns giving each block's location and whether the host's repeats cover it."""
        order = repeats.argsort()
        repeats, pages = np.append(repeats[order], 2**63 - 1), np.append(
            pages[order], 1
        )

        def get_page_counts(hashes: np.ndarray) -> np.ndarray:
            indices = repeats.searchsorted(hashes.view(np.int64))
            return np.where(
                repeats[indices] == hashes.view(np.int64), pages[indices], 1
            )

        page_counts = get_page_counts(self._substrings) * _within_page_mask(
            self._page_of, MIN_TOKENS
        )
        max_page_counts = page_counts.copy()
        token_counts = np.diff(self._bounds)
        for shift in range(1, MIN_TOKENS):
            np.maximum(
                max_page_counts[shift:],
                page_counts[:-shift],
                out=max_page_counts[shift:],
            )
        is_repeated, is_site_wide = (
            arrays.sum_lists(max_page_counts >= min_pages, self._bounds)
            >= MIN_COVERAGE * token_counts
            for min_pages in (
                2,
                max(SITE_WIDE_PAGES, SITE_WIDE_SHARE * get_page_counts(self._empty)[0]),
            )
        )
        page_indices = arrays.offsets_to_list_indices(self._page_bounds)
        return {
            "digest": np.array(list(self._pages), np.int64)[page_indices],
            "block": np.arange(len(page_indices)) - self._page_bounds[page_indices],
            "slot": self._slots.view(np.int64),
            "tokens": token_counts,
            "is_outside": self._is_outside,
            "is_repeated": is_repeated,
            "is_site_wide": is_site_wide,
        }

    def main_texts(
        self, repeats: np.ndarray, pages: np.ndarray
    ) -> list[tuple[str, int]]:
        """Apply :func:`extract_page_text` to each page. The stream must contain the whole host."""
        blocks = self.blocks(repeats, pages)
        slot_ids = np.unique(self._slots, return_inverse=True)[1]
        sizes = blocks["tokens"] * self._is_outside
        is_repeated = blocks["is_repeated"]
        is_template = 2 * np.bincount(slot_ids, sizes * is_repeated) > np.bincount(
            slot_ids, sizes
        )
        masks = blocks["is_site_wide"], is_repeated & is_template[slot_ids]
        results = {}
        for (digest, page), (start, end) in zip(
            self._pages.items(), pairwise(self._page_bounds)
        ):
            results[digest] = extract_page_text(
                page, *(np.flatnonzero(mask[start:end]) for mask in masks)
            )
        return [results[digest] for digest in self._digests]


def extract_page_text(
    page: list[Block], site_wide: Sequence[int], in_template: Sequence[int]
) -> tuple[str, int]:
    """Return a page's main text and boilerplate character count, given its repeated block indices.

    ``site_wide`` blocks appear on most pages and are boilerplate. A less frequent block is
    boilerplate only if it is outside a marked article and ``in_template``, meaning its slot holds
    mostly repeated text outside articles. Otherwise it is treated as a quotation or reprint.
    """
    is_outside = np.array([block.element.mark != IN_ARTICLE for block in page], bool)
    is_site_wide, is_template = np.zeros((2, len(page)), bool)
    is_site_wide[site_wide] = is_template[in_template] = True
    is_boilerplate = is_site_wide | is_template & is_outside
    is_removed = _preserve_reprinted_article(
        page, is_boilerplate, is_site_wide & is_outside
    )
    text = "\n".join(block.text for block in _find_article_blocks(page, ~is_removed))
    return text, sum(len(block.text) for block in compress(page, is_removed))


def page_digest(page: list[Block]) -> int:
    """Return a signed 64-bit content hash used to deduplicate pages."""
    lines = (
        f"{b.element.slot} {b.element.mark} {b.is_links} {b.is_aside} {b.text}"
        for b in page
    )
    return int.from_bytes(xxhash.xxh3_64_digest("\n".join(lines).encode()), signed=True)


def _within_page_mask(pages: np.ndarray, length: int) -> np.ndarray:
    return (
        np.append(pages, np.full(length, -1))[length - 1 : length - 1 + len(pages)]
        == pages
    )


def _preserve_reprinted_article(
    page: list[Block], is_boilerplate: np.ndarray, must_remove: np.ndarray
) -> np.ndarray:
    """Unflag the article's blocks if all are flagged as boilerplate, which indicates a reprint."""
    article_block_ids = set(map(id, _find_article_blocks(page, ~must_remove)))
    in_article = np.array([id(block) in article_block_ids for block in page], bool)
    return (
        is_boilerplate & ~in_article
        if is_boilerplate[in_article].all()
        else is_boilerplate
    )


def _find_article_blocks(page: list[Block], is_unique: np.ndarray) -> list[Block]:
    """Return the unique blocks in the marked article, or else those around the headline and body."""
    mark = max(
        (block.element.mark for block in page if not block.is_aside), default=UNMARKED
    )
    is_candidate = [
        unique and not block.is_aside and block.element.mark == mark
        for block, unique in zip(page, is_unique.tolist())
    ]
    if mark == IN_ARTICLE:
        return list(compress(page, is_candidate))

    blocks = [
        b
        for b in compress(page, is_candidate)
        if b.element.tag == "h1" or not b.is_links
    ]
    headings = (
        block for tag in ("h1", "h2") for block in blocks if block.element.tag == tag
    )
    if not (headline := next(headings, None)):
        return blocks

    # An article's paragraphs are siblings, whereas each comment or teaser has its own parent.
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.element.parent or block.element] += len(block.text) * (
            block is not headline
        )
    ancestor, body = headline.element.parent, max(
        chars_by_parent, key=chars_by_parent.get
    )
    while ancestor.first > body.first or ancestor.end < body.end:
        ancestor = ancestor.parent
    slots = {block.element.slot for block in page[ancestor.first : ancestor.end]}
    return [block for block in blocks if block.element.slot in slots]
