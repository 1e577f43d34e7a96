"""Exact Jaccard similarity join over one tile of sets, with index- and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Each set stores only the tokens that also occur in another set, in ascending order of
frequency. Its size still includes the omitted tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    find_group_offsets,
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
    sum_lists,
)


class PackedSets(NamedTuple):
    """Sets of small integers packed into a flat array, each assigned to join side 0 or 1."""

    tokens: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    sides: np.ndarray

    def of(self, set_id: int) -> np.ndarray:
        """Return the tokens of the given set."""
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]


class BlockIndex:
    """Inverted index of set prefixes, with postings blocked by set size and sorted by position.

    A probe scans only the blocks whose set size can still match (length filter), and stops at the
    first entry in a block with too few tokens remaining after its position (positional filter).
    """

    def __init__(self, sets: PackedSets, min_percent: int):
        self._sets, self._percent = sets, min_percent
        self._stride = int(sets.sizes.max()) + 1
        self._least_overlaps = -(-sets.sizes * min_percent // 100)
        self._prefixes = np.maximum(sets.lengths - self._least_overlaps + 1, 0)

        token_idx = concat_ranges(sets.offsets[:-1], self._prefixes)
        set_ids = np.repeat(np.arange(len(sets.sizes)), self._prefixes)
        suffix_lengths = sets.offsets[set_ids + 1] - token_idx
        keys = (
            2 * sets.tokens[token_idx] + sets.sides[set_ids]
        ) * self._stride + sets.sizes[set_ids]
        order = np.lexsort((-suffix_lengths, keys))
        self._members = set_ids[order]
        self._block_starts = find_group_offsets(keys[order])
        self._block_keys = keys[order][self._block_starts[:-1]]
        self._entry_keys = (
            offsets_to_list_indices(self._block_starts) * self._stride
            - suffix_lengths[order]
        )

    def probe(self, set_id: int, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates on ``side`` and each one's first match position in the probe set."""
        sets = self._sets
        min_percent = self._percent
        stride = self._stride
        size = sets.sizes[set_id]
        positions = np.arange(self._prefixes[set_id])
        posting_keys = (2 * sets.of(set_id)[positions] + side) * stride
        max_sizes = (sets.lengths[set_id] - positions) * (
            100 + min_percent
        ) // min_percent - size
        start_blocks = self._block_keys.searchsorted(
            posting_keys + self._least_overlaps[set_id]
        )
        end_blocks = self._block_keys.searchsorted(
            posting_keys + np.minimum(max_sizes, stride - 1), "right"
        )
        block_counts = np.maximum(end_blocks - start_blocks, 0)

        blocks = concat_ranges(start_blocks, block_counts)
        min_overlaps = -(
            -min_percent
            * (size + self._block_keys[blocks] % stride)
            // (100 + min_percent)
        )
        starts = self._block_starts[blocks]
        entry_counts = (
            self._entry_keys.searchsorted(blocks * stride - min_overlaps, "right")
            - starts
        )

        first_match_pos = np.full(len(sets.sizes), size)
        np.minimum.at(
            first_match_pos,
            self._members[concat_ranges(starts, entry_counts)],
            positions.repeat(block_counts).repeat(entry_counts),
        )
        first_match_pos[set_id] = size
        candidates = np.flatnonzero(first_match_pos < size)
        return candidates, first_match_pos[candidates]


class OverlapCounter:
    """Computes intersection sizes, reusing the counts of a similar set when that is cheaper.

    The pivot is the most recent set whose overlaps were computed in full. For a set R similar to
    the pivot P, ``|R & S| = |P & S| + |(R - P) & S| - |(P - R) & S|`` requires only the posting
    lists of the few tokens in their symmetric difference.
    """

    def __init__(self, sets: PackedSets):
        self._sets = sets
        self._holders = offsets_to_list_indices(sets.offsets)[np.argsort(sets.tokens)]
        self._counts = np.bincount(sets.tokens)
        self._starts = lengths_to_offsets(self._counts)
        self._marks = np.zeros(len(self._counts), bool)
        self._pivot = sets.tokens[:0]
        self._known = np.full(len(sets.sizes), -1)
        self.derived = 0

    def of(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens the given set shares with each candidate."""
        tokens = self._sets.of(set_id)
        pivot = self._pivot
        pivot_overlaps = self._known
        added = tokens[~self._within(tokens, pivot)]
        removed = pivot[~self._within(pivot, tokens)]
        is_cached = pivot_overlaps[candidates] >= 0
        recount_cost = self._sets.lengths[candidates[is_cached]].sum()
        if self._counts[added].sum() + self._counts[removed].sum() >= recount_cost:
            self._pivot = tokens
            pivot_overlaps.fill(-1)
            pivot_overlaps[candidates] = self._count(tokens, candidates)
            return pivot_overlaps[candidates]

        self.derived += 1
        delta = self._tally(added) - self._tally(removed)
        uncached = candidates[~is_cached]
        pivot_overlaps[uncached] = self._count(tokens, uncached) - delta[uncached]
        return pivot_overlaps[candidates] + delta[candidates]

    def _within(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marks[other_tokens] = True
        is_present = self._marks[tokens]
        self._marks[other_tokens] = False
        return is_present

    def _count(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        lengths = self._sets.lengths[set_ids]
        candidate_tokens = self._sets.tokens[
            concat_ranges(self._sets.offsets[set_ids], lengths)
        ]
        return sum_lists(
            self._within(candidate_tokens, tokens), lengths_to_offsets(lengths)
        )

    def _tally(self, tokens: np.ndarray) -> np.ndarray:
        postings = self._holders[
            concat_ranges(self._starts[tokens], self._counts[tokens])
        ]
        return np.bincount(postings, minlength=len(self._known))


def find_similar_sets(
    sets: PackedSets, min_percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield set IDs with their matches and the position of the first token shared with each match.

    Matches come from the opposite join side. If all sets are on side 0, this is a self-join.
    """
    index = BlockIndex(sets, min_percent)
    overlap_counter = OverlapCounter(sets)
    max_side = sets.sides.max()
    for set_id in np.lexsort((sets.sizes, sets.sides)):
        candidates, first_match_pos = index.probe(set_id, max_side - sets.sides[set_id])
        if len(candidates):
            overlaps = overlap_counter.of(set_id, candidates)
            union_sizes = sets.sizes[set_id] + sets.sizes[candidates] - overlaps
            is_similar = 100 * overlaps >= min_percent * union_sizes
            yield set_id, candidates[is_similar], first_match_pos[is_similar]
