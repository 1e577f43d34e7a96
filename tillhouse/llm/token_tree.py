"""A segment tree over runs of pre-tokens that maintains a text's token count across edits."""

import re
from collections.abc import Callable
from typing import Self

SEGMENT_CHARS = 256

# A pre-token never contains whitespace after non-whitespace, and pre-tokenization uses no
# lookbehind, so the text on each side of this boundary can be encoded independently.
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\r]")


def split_segments(text: str, min_chars: int) -> list[str]:
    """Split text at pre-token boundaries. Only the last segment can be shorter than ``min_chars``."""
    segments, start = [], 0
    while boundary := _SEGMENT_BOUNDARY.search(text, start + min_chars):
        segments.append(text[start : boundary.start()])
        start = boundary.start()
    return [*segments, text[start:]]


class TokenTree:
    """An array-backed segment tree of character and token counts.

    Node 1 is the root, node ``n`` sums nodes ``2n`` and ``2n + 1``, and leaves are text segments.
    """

    def __init__(self, segments: list[str], chars: list[int], tokens: list[int]):
        self.segments = segments
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> Self:
        """Build a tree by encoding the entire text."""
        tree = cls([], [], [])
        segments = split_segments(text, SEGMENT_CHARS)
        tree._lay_out(segments, list(map(count, segments)))
        return tree

    def edit(
        self, start: int, n_deleted: int, inserted: str, count: Callable[[str], int]
    ) -> int:
        """Replace a range, clamped to the text, and return the number of re-encoded characters."""
        n_leaves = len(self.chars) // 2
        length = self.chars[1]
        start = min(max(start, 0), length)
        end = min(start + max(n_deleted, 0), length)
        # Include one character of context on each side so the region's outer boundaries stay valid.
        first, offset = self._find(max(start - 1, 0))
        last, _ = self._find(min(end, length - 1))
        old_region = "".join(self.segments[first : last + 1])
        region = old_region[: start - offset] + inserted + old_region[end - offset :]

        n_slots = last + 1 - first
        if len(region) > 2 * SEGMENT_CHARS * n_slots:
            segments = split_segments(region, SEGMENT_CHARS)
        else:
            segments = split_segments(region, len(region) // n_slots + 1)
        segments += [""] * (n_slots - len(segments))
        token_counts = list(map(count, segments))
        self.segments[first : last + 1] = segments
        self.tokens[n_leaves + first : n_leaves + last + 1] = token_counts
        if len(segments) > n_slots:
            self._lay_out(
                self.segments, self.tokens[n_leaves : n_leaves + len(self.segments)]
            )
        else:
            self.chars[n_leaves + first : n_leaves + last + 1] = map(len, segments)
            self._sum_above(n_leaves + first, n_leaves + last)
        return len(region)

    def _find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the segment containing ``position``."""
        node = 1
        offset = 0
        n_leaves = len(self.chars) // 2
        while node < n_leaves:
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                offset, node = offset + self.chars[node], node + 1
        return node - n_leaves, offset

    def _lay_out(self, segments: list[str], token_counts: list[int]) -> None:
        n_leaves = 1 << (len(segments) - 1).bit_length()
        internal = [0] * n_leaves
        padding = [0] * (n_leaves - len(segments))
        self.segments = segments
        self.chars, self.tokens = [*internal, *map(len, segments), *padding], [
            *internal,
            *token_counts,
            *padding,
        ]
        self._sum_above(n_leaves, n_leaves + len(segments) - 1)

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
