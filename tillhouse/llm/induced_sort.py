"""Build the suffix and longest common prefix (LCP) arrays of a shard by external induced sorting.

Based on SA-IS (Nong, Zhang and Chan, 2009) and eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix
is L-type if it sorts after the next one and S-type otherwise. A leftmost S-type (LMS) suffix
directly follows an L-type one; ``valleys`` holds the LMS positions. Given the sorted LMS suffixes,
an ascending scan induces the order of the L-type suffixes and a descending scan that of the S-type
suffixes. The LMS suffixes are sorted by recursing on the ranks of the LMS substrings.

Each scan drains a disk-backed priority queue whose entries carry the LCP with the previous suffix.
The output arrays are streamed from the final scan and never fully materialized. The text and the
per-position arrays need random access, and are memory-mapped once they no longer fit in memory.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import find_group_offsets, concat_ranges
from tillhouse.llm.spill import SpillStore, SuffixQueue

# Sorted suffix positions and the LCP of each adjacent pair. Chunks overlap by one: each starts with
# the last suffix of the previous chunk.
Chunks = Iterator[tuple[np.ndarray, np.ndarray]]

_ASCENDING, _DESCENDING = 1, -1


def sort_suffixes(text: np.ndarray, alphabet_size: int, spill: SpillStore) -> Chunks:
    """Yield all suffixes of ``text`` in descending order, with their LCPs.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) > 1:
        level = _RecursionLevel(text, alphabet_size, spill)
        reduced_chunks = sort_suffixes(*level.name_valleys(), spill)
        yield from level.induce(
            (level.expand(*chunk) for chunk in reduced_chunks), with_lcps=True
        )


class _RecursionLevel:
    """The text and lookup arrays for one level of the recursion.

    Suffixes share a bucket if they have the same type, first symbol and initial run length. Each
    run is induced in bulk, so long runs of a repeated symbol do not slow down a scan.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, spill: SpillStore):
        self.text, self.spill = text, spill
        self.dtype = np.int32 if len(text) < 2**30 else np.int64
        # Length of the run ending just before each position, negated if that run is S-type.
        self.behind = self.zeros(len(text))
        # Length of the run of equal symbols starting at each position.
        self.run = self.zeros(len(text))
        self.is_small = spill.zeros(len(text), bool)
        self.bucket = self.zeros(len(text))
        self._find_runs()
        self._find_buckets(alphabet_size)

    def zeros(self, length: int) -> np.ndarray:
        return self.spill.zeros(length, self.dtype)

    def _batches(
        self, length: int, direction: int = _ASCENDING
    ) -> Iterator[np.ndarray]:
        for start in range(0, length, self.spill.batch)[::direction]:
            yield np.arange(start, min(start + self.spill.batch, length))[::direction]

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.is_small[positions] & (self.behind[positions] > 0)

    def _kinds(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.text[positions].astype(np.int64) + self.is_small[positions]

    def _find_runs(self) -> None:
        text, start, end = self.text, 0, len(self.text)
        for idx in self._batches(len(text)):
            diff_sign = np.sign(text[idx - 1] - text[idx])
            starts = np.maximum.accumulate(np.append(start, idx * (diff_sign != 0)))
            self.behind[idx], start = diff_sign * (idx - starts[:-1]), starts[-1]
        for idx in self._batches(len(text), _DESCENDING):
            is_run_end = text[idx] != text.take(idx + 1, mode="wrap")
            ends = np.minimum.accumulate(np.where(is_run_end, idx + 1, end))
            self.run[idx], end = ends - idx, ends[-1]
            self.is_small[idx] = text[idx] < text.take(ends, mode="wrap")

    def _find_buckets(self, alphabet_size: int) -> None:
        offsets = self.zeros(2 * alphabet_size + 1)
        num_lms = 0
        for idx in self._batches(len(self.text)):
            np.maximum.at(offsets, self._kinds(idx) + 1, self.run[idx])
            num_lms += np.count_nonzero(self._is_valley(idx))
        np.cumsum(offsets, dtype=self.dtype, out=offsets)

        self.valleys, cursor = self.zeros(num_lms), 0
        ascending = self.zeros(offsets[-1] + 1)
        descending = self.zeros(offsets[-1] + 1)
        for idx in self._batches(len(self.text)):
            keys = self._kinds(idx)
            run_lengths = self.run[idx]
            is_s_type = self.is_small[idx]
            bucket = np.where(
                is_s_type,
                offsets[keys + 1] - run_lengths,
                offsets[keys] + run_lengths - 1,
            )
            self.bucket[idx], is_lms = bucket, self._is_valley(idx)
            np.add.at(ascending, bucket[is_lms | ~is_s_type] + 1, self.dtype(1))
            np.add.at(descending, offsets[-1] - bucket, self.dtype(1))
            batch_lms = idx[is_lms]
            self.valleys[cursor : cursor + len(batch_lms)], cursor = (
                batch_lms,
                cursor + len(batch_lms),
            )
        # Bucket start offsets for each scan direction, in scan order.
        self.bounds = {_ASCENDING: ascending, _DESCENDING: descending}
        for bounds in self.bounds.values():
            np.cumsum(bounds, dtype=self.dtype, out=bounds)

    def induce(self, lms_chunks: Chunks, with_lcps: bool) -> Chunks:
        """Sort all suffixes, given the LMS suffixes (except the sentinel) in descending order."""
        l_pass = _InductionPass(self, _ASCENDING, with_lcps)
        for positions, lcps in lms_chunks:
            l_pass.seed(positions, lcps)
        l_pass.seed(self.valleys[-1:], np.zeros(1, self.dtype))
        s_pass = _InductionPass(self, _DESCENDING, with_lcps)
        for suffixes, lcps in l_pass.chunks():
            l_type_idx = np.flatnonzero(~self.is_small[suffixes[:-1]])
            s_pass.seed(suffixes[l_type_idx], lcps[l_type_idx])
        s_pass.seed(np.append(suffixes[-1], self.valleys[-1]), np.zeros(2, self.dtype))
        return s_pass.chunks()

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (the rank of each LMS substring) and its alphabet size."""
        lms_positions = self.valleys
        ranks = self.zeros(len(self.valleys))
        max_rank = 0
        lms_id_lookup = self.zeros(len(self.text) // 2 + 1)
        for lms_ids in self._batches(len(lms_positions)):
            lms_id_lookup[lms_positions[lms_ids] // 2] = lms_ids

        unsorted = (
            (lms_positions[idx], np.zeros_like(idx))
            for idx in self._batches(len(lms_positions) - 1)
        )
        lms_ids = np.empty(0, np.int64)
        for suffixes, _ in self.induce(unsorted, with_lcps=False):
            chunk_lms = suffixes[1:][self._is_valley(suffixes[1:])]
            lms_ids = np.append(lms_ids[-1:], lms_id_lookup[chunk_lms // 2])
            starts = lms_positions[lms_ids]
            lengths = lms_positions.take(lms_ids + 1, mode="clip") - starts + 1
            lcps = self._compare(starts[:-1], starts[1:], lengths[1:])
            is_distinct = (lcps < lengths[1:]) | (lengths[1:] != lengths[:-1])
            ranks[lms_ids[1:]] = max_rank + np.cumsum(is_distinct)
            max_rank += int(is_distinct.sum())
        return np.subtract(max_rank, ranks, out=ranks), max_rank + 1

    def expand(
        self, suffixes: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map a chunk of reduced-text suffixes to LMS positions, each with its LCP to the next."""
        starts = self.valleys[suffixes[:-1]]
        left = self.valleys[suffixes[:-1] + lcps]
        right = self.valleys[suffixes[1:] + lcps]
        return starts, left - starts + self._compare(left, right, len(self.text) - left)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs of suffix pairs run by run, stopping once they reach or pass ``limits``."""
        lcps = np.zeros(len(left), self.dtype)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            step = np.minimum(self.run[left], self.run[right]) * (
                self.text[left] == self.text[right]
            )
            lcps[active_pairs] += step
            limits = limits - step
            still_active = np.flatnonzero((step > 0) & (limits > 0))
            left = (left + step)[still_active]
            right = (right + step)[still_active]
            active_pairs = active_pairs[still_active]
            limits = limits[still_active]
        return lcps


class _InductionPass:
    """A single scan of the priority queue, in which each popped suffix pushes its preceding run."""

    def __init__(self, level: _RecursionLevel, direction: int, with_lcps: bool):
        self._level = level
        self._direction = direction
        self._with_lcps = with_lcps
        self._bounds = level.bounds[direction]
        self._queue = SuffixQueue(int(self._bounds[-1]), level.dtype, level.spill)
        self._filled = level.zeros(len(self._bounds))
        self._last_source = level.zeros(len(self._bounds))
        self._minima = _RangeMinima(level.dtype)

    def seed(self, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Push presorted suffixes, given in reverse scan order."""
        order, buckets, offsets, _ = self._deal(positions)
        self._queue.push(
            self._bounds[buckets + 1] - 1 - offsets, positions[order], lcps[order]
        )

    def chunks(self) -> Chunks:
        """Drain the queue, yielding chunks of sorted suffixes and their LCPs."""
        level = self._level
        num_popped = 0
        num_buffered = 0
        suffix_buffer, lcp_buffer = [], []
        for positions, lcps in self._queue.drain():
            if self._with_lcps:
                # At a bucket boundary, the LCP cannot extend past the suffix's initial run.
                pairs = (
                    np.concatenate((suffix_buffer[-1][-1:], positions))
                    if num_popped
                    else positions
                )
                symbols = level.text[pairs]
                run_lengths = level.run[pairs]
                boundary_lcps = np.minimum(run_lengths[1:], run_lengths[:-1]) * (
                    symbols[1:] == symbols[:-1]
                )
                pair_lcps = lcps if num_popped else lcps[1:]
                np.maximum(pair_lcps, boundary_lcps, out=pair_lcps)
                self._minima.extend(lcps)
            self._push_runs(positions, num_popped)
            suffix_buffer.append(positions)
            lcp_buffer.append(lcps if num_popped else lcps[1:])
            num_popped = num_popped + len(positions)
            num_buffered = num_buffered + len(positions)
            if num_buffered >= level.spill.batch or num_popped == self._bounds[-1]:
                yield np.concatenate(suffix_buffer), np.concatenate(lcp_buffer)
                suffix_buffer = [positions[-1:]]
                lcp_buffer = []
                num_buffered = 0

    def _push_runs(self, popped: np.ndarray, first_rank: int) -> None:
        lengths = self._level.behind[popped] * self._direction
        sources = (lengths > 0).nonzero()[0]
        ends = popped[sources]
        lengths = lengths[sources]
        sources = sources + first_rank
        offset = 0
        while len(sources):
            step = max(self._level.spill.batch // len(sources), 1)
            counts = np.minimum(lengths - offset, step)
            run_lengths = concat_ranges(offset + 1, counts)
            self._push(
                ends.repeat(counts) - run_lengths, run_lengths, sources.repeat(counts)
            )
            offset += step
            remaining = (lengths > offset).nonzero()[0]
            ends = ends[remaining]
            lengths = lengths[remaining]
            sources = sources[remaining]

    def _push(
        self, positions: np.ndarray, run_lengths: np.ndarray, sources: np.ndarray
    ) -> None:
        """Push induced suffixes onto the queue.

        The LCP of adjacent suffixes in a bucket is their run length plus the LCP of the source
        suffixes that follow those runs.
        """
        order, buckets, offsets, group_bounds = self._deal(positions)
        lcps = offsets
        if self._with_lcps:
            sources = sources[order]
            group_starts = group_bounds[:-1]
            prev_sources = np.concatenate((sources[:1], sources[:-1]))
            prev_sources[group_starts] = self._last_source[buckets[group_starts]]
            self._last_source[buckets[group_starts]] = sources[group_bounds[1:] - 1]
            lcps = (
                run_lengths[order] + self._minima.between(prev_sources, sources)
            ) * (offsets > 0)
        self._queue.push(self._bounds[buckets] + offsets, positions[order], lcps)

    def _deal(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Assign each suffix the next free offset in its bucket.

        Returns the stable sort order by bucket, each sorted suffix's bucket and offset within it,
        and the group boundaries.
        """
        buckets = self._level.bucket[positions].astype(np.int64)
        if self._direction == _DESCENDING:
            buckets = len(self._bounds) - 2 - buckets
        idx = np.arange(len(positions))
        index_bits = len(positions).bit_length()
        keys = buckets << index_bits | idx
        keys.sort()
        buckets = keys >> index_bits
        group_bounds = find_group_offsets(buckets)
        group_starts = group_bounds[:-1]
        unique_buckets = buckets[group_starts]
        counts = group_bounds[1:] - group_starts
        filled = self._filled[unique_buckets]
        self._filled[unique_buckets] = filled + counts
        return (
            keys & (1 << index_bits) - 1,
            buckets,
            idx + (filled - group_starts).repeat(counts),
            group_bounds,
        )


class _RangeMinima:
    """Streaming range minimum queries (RMQ) for ranges that end in the latest batch.

    From earlier batches, only values smaller than all subsequent values are retained.
    """

    def __init__(self, dtype: type):
        self._values = np.empty(0, dtype)
        self._old_ranks = np.empty(0, np.int64)
        self._first = self._end = 0

    def extend(self, values: np.ndarray) -> None:
        """Add the next batch."""
        ranks = np.concatenate((self._old_ranks, np.arange(self._first, self._end)))
        minima_idx = (
            find_group_offsets(np.minimum.accumulate(self._values[::-1])[::-1])[1:] - 1
        )
        self._values, self._old_ranks = (
            np.concatenate((self._values[minima_idx], values)),
            ranks[minima_idx],
        )
        self._first, self._end = self._end, self._end + len(values)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each rank range ``(start, end]``, using a sparse table."""
        low = self._old_ranks.searchsorted(starts, "right") + np.maximum(
            starts + 1 - self._first, 0
        )
        high = ends + (len(self._old_ranks) + 1 - self._first)
        low = np.minimum(low, high - 1)
        powers = np.frexp(high - low)[1] - 1
        table = np.empty((powers.max() + 1, len(self._values)), self._values.dtype)
        table[0] = self._values
        for power in range(len(table) - 1):
            row, half = table[power], 1 << power
            np.minimum(row[:-half], row[half:], out=table[power + 1, :-half])
        flat = table.ravel()
        row_offsets = powers * len(self._values)
        return np.minimum(
            flat[row_offsets + low], flat[row_offsets + high - (1 << powers)]
        )
