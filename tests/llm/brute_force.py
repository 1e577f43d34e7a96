"""Brute-force Python reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import regex


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicates(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> dict[int, tuple]:
    """Return each document's shingle count, connected component and near-duplicate count."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component, degrees = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                degrees.update((left_id, right_id))
                low, high = sorted((component[left_id], component[right_id]))
                if low != high:
                    component = {
                        k: low if v == high else v for k, v in component.items()
                    }
    return {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def remove_repeated_spans(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + width]) for start in range(len(text) - width + 1)
        ]

    counts = Counter(
        window_hash for text in encoded for window_hash in hash_windows(text)
    )
    results = []
    for text in encoded:
        removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removed[start : start + width] = True
        spans, start = [], 0
        for is_removed, run in groupby(removed.tolist()):
            end = start + len(list(run))
            spans, start = spans + [(start, end)] * is_removed, end
        results.append((spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
    return results


def find_overlap(text: str | None, item: str | None) -> tuple[int, int] | None:
    """Return the highest match count and earliest match position across 17-word windows.

    Only windows that meet the match threshold count. Return None if there are none.
    """
    doc_words, item_words = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (t or "").lower()) for t in (text, item)
    )
    if len(item_words) < 8 and len(doc_words) != len(item_words):
        return None
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for item_position, word in enumerate(item_words):
        item_positions[word].append(item_position)
    for position, word in enumerate(doc_words):
        for item_position in item_positions.get(word, ()):
            diagonals[position - item_position].append(position)
    windows = [
        (sum(start <= position < start + 17 for position in positions), start)
        for offset, positions in diagonals.items()
        if len(item_words) >= 8 or offset == 0
        for start in positions
    ]
    min_matches = min(13, math.ceil(13 * len(item_words) / 17))
    hits = [window for window in windows if window[0] >= min_matches]
    return (max(hits)[0], min(start for _, start in hits)) if hits else None


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, count: int
) -> list[int]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    scores = (np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id]).sum(1)
    return ids[np.lexsort((ids, -scores))][:count].tolist()


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: int = 3
) -> dict:
    """Allocate a budget by weight, capping each source and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_repeats * sizes[source] for source in over_cap}
    return capped
