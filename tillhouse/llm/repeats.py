"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

A single suffix array over the whole corpus would run in one task, so the corpus is first sharded in
a way that co-locates all occurrences of a string. A window is a substring of the minimum repeat
length. Its anchor is its minimizer (the n-gram with the lowest hash), which depends only on the
window's content:

* A window whose anchor occurs once is unique.
* Windows that share an anchor go to the same bucket (the ``home`` column). Adjacent windows usually
  share a bucket and are shuffled as one text fragment. Identical fragments are deduplicated.
* Windows whose anchor is too frequent for one bucket are retried with longer anchors, finally
  falling back to the hash of the whole window.

Each shard of fragments is then suffix-sorted by :mod:`tillhouse.llm.induced_sort`, and the longest
common prefixes (LCPs) of adjacent suffixes identify the repeated windows. Anchor hashes only
determine which windows are compared.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.corpus import document_key, pack_documents
from tillhouse.llm.induced_sort import sort_suffixes
from tillhouse.llm.spill import SpillStore
from tillhouse.operators.joins import salted_lookup
from tillhouse.sources.scratch import Workspace

MIN_BYTES = 400
SHARD_BYTES = 3 * 2**20
# Maximum number of queue tuples or table entries that a task holds in memory.
MAX_IN_MEMORY_ITEMS = 2**20
# Anchors with more occurrences than this are hot keys. A bucket corresponds to a BUCKET_BYTES range
# of one text, so the two constants together bound the bucket size.
HOT_OCCURRENCES = 256
BUCKET_BYTES = 2**14
# Anchor length as a fraction of the window size: for the first pass, then for each hot-key retry.
ANCHOR_LENGTH_RATIOS = (0.4, 0.92, 1.0)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SCAN_WINDOWS = 2**15
# Shard alphabet: 0 terminates the shard, 1 terminates a fragment, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    memory_items: int = MAX_IN_MEMORY_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs at another position, in the same or another document. All occurrences are removed,
    including the first. Spans are the maximal runs of such bytes, as zero-based ``[start, end)``
    ranges.

    Null text is treated as empty, and a null ``doc_id`` is treated like any other ID. Each row is a
    separate document, so duplicate rows count as repeats. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and b"".join(_slices_outside_spans(text, doc_spans))
                for text, doc_spans in pairs
            ],
            "binary",
        )

    text = _to_bytes("document.text")
    return _with_spans(documents, min_bytes, memory_items).select(
        "document.doc_id",
        F.length(text).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        F.coalesce(
            remove_spans_udf(F.when(F.col("spans").isNotNull(), text), "spans"), text
        ).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, min_words: int = 0
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    A repeated passage of ``min_words`` words also counts as a span, even if under ``min_bytes``.
    Spans shorter than both ``min_words`` words and ``MIN_BYTES`` are retained. A character split by
    a span boundary is removed entirely. ``n_chars`` is updated if present. Documents left with only
    whitespace are dropped; those without spans are returned unchanged, even if null or empty.
    """

    def remove_spans(text: bytes, spans: list[dict]) -> str | None:
        def meets_min_length(span: dict) -> bool:
            passage = text[span["start"] : span["end"]]
            return len(passage) >= MIN_BYTES or len(passage.split()) >= min_words

        parts = _slices_outside_spans(text, list(filter(meets_min_length, spans)))
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if len(parts) > 1
            else None
        )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and remove_spans(text, doc_spans) for text, doc_spans in pairs],
            "string",
        )

    document = F.col("document")
    remaining_text = F.col("rest")
    updated_doc = document.withField("text", remaining_text)
    if "n_chars" in documents.columns:
        length = F.length(remaining_text).cast(documents.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    affected_text = F.when(F.col("spans").isNotNull(), _to_bytes("document.text"))
    return (
        _with_spans(documents, min_bytes, MAX_IN_MEMORY_ITEMS, min_words)
        # Mark the UDF nondeterministic so that the filter below does not evaluate it again.
        .withColumn(
            "rest", remove_spans_udf.asNondeterministic()(affected_text, "spans")
        )
        .filter(remaining_text.isNull() | remaining_text.rlike(r"\S"))
        .select(
            F.when(remaining_text.isNull(), document)
            .otherwise(updated_doc)
            .alias("document")
        )
        .select("document.*")
    )


def _to_bytes(column: str) -> Column:
    return F.coalesce(column, F.lit("")).cast("binary")


def _slices_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return [text[start:end] for start, end in zip(starts, ends)]


def _with_spans(
    documents: DataFrame, window_size: int, memory_items: int, min_words: int = 0
) -> DataFrame:
    """Return each packed ``document`` with its repeated ``spans`` (null if there are none)."""
    if window_size < 1:
        raise ValueError("a repeat has at least one byte")
    texts = documents.select(document_key(), _to_bytes("text").alias("text"))
    by_position = Window.partitionBy("key").orderBy("first", "last")
    max_prev_end = (
        F.max("last").over(by_position.rowsBetween(Window.unboundedPreceding, -1))
        + window_size
    )
    span = F.struct(
        F.min("first").alias("start"), (F.max("last") + window_size).alias("end")
    )
    with Workspace(documents.sparkSession) as work:
        windows = _find_repeated_windows(
            texts, window_size, _anchor_lengths(window_size), work, memory_items
        )
        if 0 < 2 * min_words - 1 < window_size:
            windows = windows.union(
                _find_short_repeats(texts, window_size, min_words, work, memory_items)
            )
        spans = work.keep(
            windows.distinct()
            .withColumn("is_apart", F.col("first") > max_prev_end)
            .withColumn("number", F.count_if("is_apart").over(by_position))
            .groupBy("key", "number")
            .agg(span.alias("span"))
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        )
    return pack_documents(documents).join(spans, "key", "left")


def _anchor_lengths(window_size: int) -> list[int]:
    return sorted({math.ceil(ratio * window_size) for ratio in ANCHOR_LENGTH_RATIOS})


def _find_short_repeats(
    texts: DataFrame,
    window_size: int,
    min_words: int,
    work: Workspace,
    memory_items: int,
) -> DataFrame:
    """Find ranges covering all repeats of ``min_words`` words in under ``window_size`` bytes.

    Each range is ``[first, last + window_size)``. Every occurrence of such a passage lies in a
    word-dense range, so only those ranges are searched.
    """
    dense_ranges = work.store(_find_word_dense_ranges(texts, window_size, min_words))
    min_length = 2 * min_words - 1
    offset = F.col("key.offset")
    return _find_repeated_windows(
        dense_ranges, min_length, _anchor_lengths(min_length), work, memory_items
    ).select(
        "key.key",
        offset + F.col("first"),
        offset + F.col("last") + min_length - window_size,
    )


def _find_word_dense_ranges(
    texts: DataFrame, window_size: int, min_words: int
) -> DataFrame:
    """Find ranges covering all substrings under ``window_size`` bytes with ``min_words``+ words.

    Such a substring may begin mid-word, so only the starts of its remaining words are counted.
    """

    def process_batch(batch: pa.RecordBatch) -> list:
        data, offsets = arrays.flatten_texts(batch["text"])
        is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        word_starts = np.flatnonzero(
            ~is_space & (np.roll(is_space, 1) | (min_words == 1))
        )
        last = word_starts[max(min_words - 2, 0) :]
        dense_idx = np.flatnonzero(last - word_starts[: len(last)] < window_size)
        first, last = word_starts[dense_idx], last[dense_idx]
        rows = offsets.searchsorted(first, "right") - 1
        rows, first, last = (
            values[last < offsets[rows + 1]] for values in (rows, first, last)
        )
        starts = np.maximum(last - window_size, offsets[rows])
        ends = np.minimum(first + window_size, offsets[rows + 1])

        bounds = arrays.find_group_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
        rows, starts, ends = (
            rows[bounds[:-1]],
            starts[bounds[:-1]],
            ends[bounds[1:] - 1],
        )
        range_texts = [data[start:end].tobytes() for start, end in zip(starts, ends)]
        return [batch["key"].take(rows), starts - offsets[rows], range_texts]

    key_type = texts.schema["key"].dataType.simpleString()
    dense_ranges = arrays.map_text_batches(
        texts, process_batch, f"key {key_type}, offset bigint, text binary"
    )
    return dense_ranges.select(F.struct("key", "offset").alias("key"), "text")


def _find_repeated_windows(
    texts: DataFrame,
    window_size: int,
    anchor_lengths: Sequence[int],
    work: Workspace,
    memory_items: int,
) -> DataFrame:
    """Return the start positions of repeated windows as inclusive ``[first, last]`` ranges.

    This pass uses the first of ``anchor_lengths``; the rest are used to recurse on hot anchors.
    """
    anchors = work.store(_extract_anchors(texts, window_size, anchor_lengths[0]))
    bucketed_texts = texts.join(
        _assign_buckets(anchors, can_refine=len(anchor_lengths) > 1), "key"
    )
    fragments = work.store(_extract_fragments(bucketed_texts, window_size))
    distinct_fragments = work.store(
        fragments.groupBy(F.col("piece").alias("key")).agg(
            F.first("text").alias("text"),
            F.first("home").alias("home"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    is_hot = F.col("home").isNull()
    length = F.length("text").cast("bigint")
    bucketed_bytes, hot_count = distinct_fragments.agg(
        F.sum(F.when(~is_hot, length)), F.count_if(is_hot)
    ).first()

    shards = distinct_fragments.filter(~is_hot).repartition(
        (bucketed_bytes or 0) // SHARD_BYTES + 1, "home"
    )
    repeats = _find_repeats_in_shards(
        shards, window_size, SpillStore(work.folder, memory_items)
    )
    repeats = repeats.union(
        distinct_fragments.filter(F.col("copies") > 1).select(
            "key", F.lit(0), length - window_size
        )
    )
    if hot_count:
        hot_fragments = distinct_fragments.filter(is_hot).select("key", "text")
        repeats = repeats.union(
            _find_repeated_windows(
                hot_fragments, window_size, anchor_lengths[1:], work, memory_items
            )
        )

    fragment_repeats = work.store(repeats.withColumnRenamed("key", "piece"))
    offset = F.col("offset")
    return (
        salted_lookup(
            fragments.select("key", "piece", "offset"),
            fragment_repeats,
            ["piece"],
            "key",
        )
        .filter(F.col("first").isNotNull())
        .select(
            "key",
            *((offset + F.col(bound)).alias(bound) for bound in ("first", "last")),
        )
    )


def _extract_anchors(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return each run of windows sharing an ``anchor``, with its count in the run (``times``)."""

    def process_batch(batch: pa.RecordBatch) -> list:
        data, offsets = arrays.flatten_texts(batch["text"])
        starts, hashes, positions = _minimizers(data, window_size, anchor_length)
        # The texts were concatenated for scanning, so clip each run to the windows within one text.
        rows = np.flatnonzero(np.diff(offsets) >= window_size)
        first_run = starts.searchsorted(offsets[rows], "right") - 1
        run_counts = (
            starts.searchsorted(offsets[rows + 1] - window_size, "right") - first_run
        )
        rows = rows.repeat(run_counts)
        run_idx = arrays.concat_ranges(first_run, run_counts)
        first = np.maximum(starts[run_idx], offsets[rows]) - offsets[rows]
        ends = np.append(starts[1:], len(data))[run_idx] - 1
        last = np.minimum(ends, offsets[rows + 1] - window_size) - offsets[rows]

        bounds = arrays.find_group_offsets(rows, hashes[run_idx])
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        occurrences = 1 + (
            positions[run_idx[first_idx]] != positions[run_idx[last_idx]]
        )
        run_columns = (
            rows[first_idx],
            hashes[run_idx[first_idx]].view(np.int64),
            first[first_idx],
            last[last_idx],
            occurrences,
        )
        rows, *columns = (
            _deduplicate_local_windows(batch["key"], *run_columns)
            if anchor_length == window_size
            else run_columns
        )
        return [batch["key"].take(rows), *columns]

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, anchor bigint, first int, last int, times int"
    return arrays.map_text_batches(texts, process_batch, schema)


def _deduplicate_local_windows(
    keys: pa.Array, *run_columns: np.ndarray
) -> list[np.ndarray]:
    """Emit each distinct window once per text for matching, even if the text is highly periodic.

    Windows that repeat within a text only need to be compared with each other, so they get an
    anchor derived from the text's key and are merged into long runs.
    """
    rows, anchors, first, last, _ = run_columns
    order = np.lexsort((anchors, rows))
    bounds = arrays.find_group_offsets(rows[order], anchors[order])
    duplicate_idx = np.sort(order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))])
    run_bounds = arrays.find_group_offsets(
        rows[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    first_idx = duplicate_idx[run_bounds[:-1]]
    last_idx = duplicate_idx[run_bounds[1:] - 1]
    key_digests = (
        xxhash.xxh3_64_digest(repr(key).encode())
        for key in keys.take(rows[first_idx]).tolist()
    )
    local_anchors = np.frombuffer(b"".join(key_digests), np.int64)
    merged_columns = (
        rows[first_idx],
        local_anchors,
        first[first_idx],
        last[last_idx],
        np.full(len(first_idx), 2),
    )
    return [
        np.append(old[order[bounds[:-1]]], new)
        for old, new in zip(run_columns, merged_columns)
    ]


def _minimizers(
    data: np.ndarray, window_size: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the window starts where the leftmost minimizer changes, with its hash and position."""
    chunks = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(data) - window_size + 1, _SCAN_WINDOWS):
        hashes = data[start : start + _SCAN_WINDOWS + window_size - 1].astype(np.uint64)
        for step in _doubling_shifts(anchor_length):
            left = (hashes[:-step] + np.uint64(step)) * arrays.GOLDEN_RATIO_64
            hashes = (left ^ (left >> 29)) + hashes[step:]
        mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        minima = hashes * arrays.GOLDEN_RATIO_64 & ~mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_shifts(window_size - anchor_length + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        window_starts = arrays.find_group_offsets(minima)[:-1]
        positions = (minima[window_starts] & mask).view(np.int64)
        chunks.append((start + window_starts, hashes[positions], start + positions))
    return [np.concatenate(parts) for parts in zip(*chunks)]


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that extend a sliding aggregate to ``length`` positions by doubling."""
    covered = 1
    while step := min(covered, length - covered):
        yield step
        covered += step


def _assign_buckets(anchors: DataFrame, can_refine: bool) -> DataFrame:
    """Collect each text's shared-anchor runs and their buckets (null if hot) into ``stretches``."""
    bucket_id = F.xxhash64("key", F.floor(F.col("first") / BUCKET_BYTES))
    is_bucketed = (F.sum("times") <= HOT_OCCURRENCES) | F.lit(not can_refine)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("times").alias("occurrences"),
            F.when(is_bucketed, F.min(bucket_id)).alias("home"),
        )
        .filter(F.col("occurrences") > 1)
    )
    return (
        salted_lookup(anchors, shared_anchors, ["anchor"], "key")
        .filter(F.col("occurrences").isNotNull())
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "last", "home"))).alias(
                "stretches"
            )
        )
    )


def _extract_fragments(bucketed_texts: DataFrame, window_size: int) -> DataFrame:
    """Merge adjacent runs in the same bucket into fragments.

    Each fragment has its ``text``, its ``offset`` and a digest of its bucket and text (``piece``).
    """

    def process_batch(batch: pa.RecordBatch) -> list:
        data, offsets = arrays.flatten_texts(batch["text"])
        first, last, buckets = batch["stretches"].flatten().flatten()
        first, last = first.to_numpy(), last.to_numpy()
        rows = arrays.offsets_to_list_indices(batch["stretches"].offsets.to_numpy())
        is_boundary = np.array(buckets.is_null()) | (first != np.roll(last, 1) + 1)
        bounds = arrays.find_group_offsets(
            rows, buckets.fill_null(0).to_numpy(), is_boundary.cumsum()
        )
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        rows = rows[first_idx]
        starts = offsets[rows] + first[first_idx]
        ends = offsets[rows] + last[last_idx] + window_size
        texts = [data[start:end].tobytes() for start, end in zip(starts, ends)]
        return [
            batch["key"].take(rows),
            first[first_idx],
            buckets.take(first_idx),
            texts,
        ]

    key_type = bucketed_texts.schema["key"].dataType.simpleString()
    fragments = arrays.map_text_batches(
        bucketed_texts,
        process_batch,
        f"key {key_type}, offset bigint, home bigint, text binary",
    )
    digest_input = F.concat(F.format_string("%d:", "home").cast("binary"), "text")
    return fragments.withColumn("piece", F.unhex(F.sha2(digest_input, 256)))


def _find_repeats_in_shards(
    shards: DataFrame, window_size: int, spill: SpillStore
) -> DataFrame:
    """Find the repeated windows within each partition of fragments."""
    schema = "key binary, first bigint, last bigint"
    arrow_schema = arrays.ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text, batch_metadata = _lay_out(batches, spill)
        is_repeated = spill.zeros(len(text), bool)
        for suffixes, lcps in sort_suffixes(text, _FIRST_BYTE + 256, spill):
            match_idx = np.flatnonzero(lcps >= window_size)
            is_repeated[suffixes[match_idx]] = is_repeated[suffixes[match_idx + 1]] = (
                True
            )
        for digests, bounds in batch_metadata:
            edges_by_fragment = [
                np.flatnonzero(
                    np.diff(
                        is_repeated[start : end - window_size],
                        prepend=False,
                        append=False,
                    )
                )
                for start, end in pairwise(bounds[:])
            ]
            keys = (
                digests[:]
                .repeat([len(edges) // 2 for edges in edges_by_fragment])
                .tolist()
            )
            edges = np.concatenate(edges_by_fragment)
            yield pa.record_batch(
                [keys, edges[::2], edges[1::2] - 1], schema=arrow_schema
            )
        arrays.release_memory()

    return shards.select("key", "text").mapInArrow(process_partition, schema)


def _lay_out(
    batches: Iterator[pa.RecordBatch], spill: SpillStore
) -> tuple[np.ndarray, list]:
    """Concatenate fragments into one text and return it with each batch's digests and offsets."""
    parts, length = [], 0
    for batch in batches:
        data, offsets = arrays.flatten_texts(batch["text"])
        symbols = np.insert(
            data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        digests = arrays.flatten_texts(batch["key"])[0].copy().view("V32")
        part = symbols, digests, length + offsets + np.arange(len(offsets))
        length += len(symbols)
        parts.append(
            part if length <= spill.capacity else tuple(map(spill.write, part))
        )
    text = spill.zeros(length + 1, np.int16)
    for symbols, _, bounds in parts:
        start, *_, end = bounds[:]
        text[start:end] = symbols[:]
    return text, [part[1:] for part in parts]
