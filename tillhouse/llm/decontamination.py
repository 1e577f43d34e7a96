"""Detect benchmark contamination in training documents using spaced seeds, allowing substitutions.

A document overlaps a benchmark item if 13 of 17 consecutive words match in an ungapped alignment.
Both are hashed with masks that skip some positions. The masks are chosen so that at least one
avoids all mismatches, wherever they occur, so the join on seed hashes has no false negatives.

Shorter items must match in the same proportion of words, rounded up. Items under 8 words occur in
longer texts by chance, so they are only matched against whole documents of the same length.

Texts are split into tiles of 64 words, padded with context on both sides. A Bloom filter of the
benchmark's seeds prunes nearly all corpus tiles before the shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.corpus import document_key, pack_documents, sanitize_text
from tillhouse.llm.words import PUNCTUATION_TABLE, hash_words
from tillhouse.operators.joins import salted_lookup
from tillhouse.sources.scratch import Workspace

WINDOW_WORDS = 17
MIN_MATCHING_WORDS = 13
SEED_MASKS = ("1101111", "1110100011", "10110001011", "1110001000011")
# Items up to this length may be too short for SEED_MASKS, so they also use SHORT_SEED_MASKS.
SHORT_ITEM_WORDS = 14
SHORT_SEED_MASKS = ("11111", "111011", "110000111", "110001011")
# Shorter items match inside longer texts by chance, so they are only compared with whole texts.
MIN_ITEM_WORDS = 8

# Bloom filter bits per seed, with the total capped to limit the broadcast to 128 MiB. Reaching the
# cap only lets more false positives through to the join.
BLOOM_BITS_PER_SEED = 128
MAX_FILTER_BITS = 2**30
_BLOOM_PROBES = 4

_TILE, _MARGIN = 64, WINDOW_WORDS - 1
_PADDED_TILE_WORDS = _TILE + 2 * _MARGIN
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_OVERLAPS_TYPE = "array<struct<item_id: bigint, agreeing: int, first_word: bigint>>"


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each document.

    Each overlap has an ``item_id``, the maximum number of matching words in a window
    (``agreeing``), and the document's zero-based position of the first match in a qualifying window
    (``first_word``). Case and punctuation are ignored, and words are compared by 64-bit hashes.

    At least 13 of 17 consecutive words must match. Shorter items need the same proportion, rounded
    up: 10 of 13, 7 of 8, 4 of 5, 4 of 4. Items under ``MIN_ITEM_WORDS`` words are only compared
    with whole documents of the same length, not searched for inside longer ones.

    Null or empty texts in either table never match. Null IDs are treated like any other ID.
    Duplicate documents each get an output row, while duplicate items are reported once. Texts are
    never truncated, other columns are ignored, and an empty benchmark flags no documents.
    """
    return (
        documents.select(document_key())
        .join(_find_overlaps(documents, benchmark), "key", "left")
        .select(
            "key.doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array().cast(_OVERLAPS_TYPE)).alias("overlaps"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    clean_df = pack_documents(documents).join(
        _find_overlaps(documents, benchmark), "key", "left_anti"
    )
    return clean_df.select("document.*")


def _find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the ``key`` and ``overlaps`` of each contaminated document."""
    spark = documents.sparkSession
    with Workspace(spark) as workspace:
        texts = benchmark.select(
            F.col("item_id").cast("bigint").alias("key"), sanitize_text("text")
        )
        item_tiles = workspace.store(_build_tiles(texts))
        item_seeds = item_tiles.select("tile", F.inline("seeds")).toDF(
            "item_tile", "seed", "item_place"
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        texts = documents.select(document_key(), sanitize_text("text"))
        doc_tiles = workspace.store(
            _build_tiles(texts, lambda seeds: _probe_bloom_filter(bloom.value, seeds))
        )
        bloom.destroy()

        alignments = (
            salted_lookup(
                doc_tiles.select("tile", F.inline("seeds")),
                item_seeds,
                ["seed"],
                "tile",
            )
            .filter(F.col("item_tile").isNotNull())
            .select(
                "tile",
                "item_tile",
                (F.col("item_place") - F.col("place")).alias("shift"),
            )
            .distinct()
        )
        min_matches = F.ceil(
            F.least("n_words", F.lit(WINDOW_WORDS)) * MIN_MATCHING_WORDS / WINDOW_WORDS
        )
        item_lookup = item_tiles.select("tile", "key", "words", min_matches)
        alignments = workspace.store(alignments)
        candidates = salted_lookup(
            alignments.join(doc_tiles.select("tile", "key", "start", "words"), "tile"),
            item_lookup.toDF("item_tile", "item_id", "item_words", "needed"),
            ["item_tile"],
            "tile",
            sample_from=alignments,
        )
        verify_udf = F.arrow_udf(
            _verify_candidates, "agreeing int, place int"
        ).asNondeterministic()
        overlap = F.struct("item_id", "agreeing", "first_word")
        return workspace.keep(
            candidates.withColumn(
                "match", verify_udf("words", "item_words", "shift", "needed")
            )
            .filter(F.col("match.agreeing") >= F.col("needed"))
            .groupBy("key", "item_id")
            .agg(
                F.max("match.agreeing").alias("agreeing"),
                F.min(F.col("start") + F.col("match.place")).alias("first_word"),
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
        )


def _build_tiles(
    texts: DataFrame, seed_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Split texts into tiles, keeping those with at least one selected seed.

    ``words`` holds a tile's word hashes from position ``start``, with 0 as padding.
    """

    def split_into_tiles(batch: pa.RecordBatch) -> list:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _NON_ASCII_PUNCTUATION, " "
        )
        words, offsets = hash_words(normalized, PUNCTUATION_TABLE)
        positions, seeds = _extract_seeds(words, offsets, seed_filter)
        row_indices = offsets.searchsorted(positions, "right") - 1
        tile_indices, positions = np.divmod(positions - offsets[row_indices], _TILE)

        tile_offsets = arrays.find_group_offsets(row_indices, tile_indices)
        row_indices = row_indices[tile_offsets[:-1]]
        starts = tile_indices[tile_offsets[:-1]] * _TILE - _MARGIN
        word_counts = np.diff(offsets)[row_indices]
        word_indices = starts[:, None] + np.arange(_PADDED_TILE_WORDS)
        in_bounds = (word_indices >= 0) & (word_indices < word_counts[:, None])
        tile_words = (
            words.take(offsets[row_indices, None] + word_indices, mode="clip")
            * in_bounds
        )
        seeds = pa.StructArray.from_arrays(
            [seeds.view(np.int64), positions], ["seed", "place"]
        )
        seed_lists = arrays.to_list_array(seeds, tile_offsets)
        return [
            batch["key"].take(row_indices),
            word_counts,
            starts,
            list(map(bytes, tile_words)),
            seed_lists,
        ]

    schema = f"""key {texts.schema["key"].dataType.simpleString()}, n_words bigint, start bigint,
        words binary, seeds array<struct<seed: bigint, place: bigint>>"""
    return arrays.map_text_batches(texts, split_into_tiles, schema).withColumn(
        "tile", F.monotonically_increasing_id()
    )


def _extract_seeds(
    words: np.ndarray,
    offsets: np.ndarray,
    seed_filter: Callable[[np.ndarray], np.ndarray] | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the selected seeds, sorted by position.

    Seeds that cross a text boundary are dropped. Without ``seed_filter``, the texts are treated as
    benchmark items, and each item's length determines which masks apply.
    """
    positions, seeds = _extract_whole_text_seeds(words, offsets)
    selected = seed_filter(seeds) if seed_filter else slice(None)
    results = [(positions[selected], seeds[selected])]
    lengths = np.diff(offsets)
    for mask_id, mask in enumerate(SEED_MASKS + SHORT_SEED_MASKS, 1):
        seeds = np.full(max(len(words) - len(mask) + 1, 0), mask_id, np.uint64)
        for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
            seeds += words[shift : shift + len(seeds)]
            seeds *= arrays.GOLDEN_RATIO_64
        if seed_filter:
            positions = seed_filter(seeds)
        else:
            uses_mask = (lengths >= MIN_ITEM_WORDS) & (
                (lengths <= SHORT_ITEM_WORDS) | (mask in SEED_MASKS)
            )
            positions = np.flatnonzero(uses_mask.repeat(lengths))
        positions = positions[
            positions + len(mask) <= offsets[offsets.searchsorted(positions, "right")]
        ]
        results.append((positions, seeds[positions]))
    positions, seeds = map(np.concatenate, zip(*results))
    order = positions.argsort(kind="stable")
    return positions[order], seeds[order]


def _extract_whole_text_seeds(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a position and a whole-text hash for each word of texts under ``MIN_ITEM_WORDS``.

    If the text is long enough to allow a mismatch, each hash leaves out the word at its position.
    """
    row_indices = np.flatnonzero(np.diff(offsets) < MIN_ITEM_WORDS)
    word_counts = np.diff(offsets)[row_indices]
    positions = arrays.concat_ranges(offsets[row_indices], word_counts)
    lengths = word_counts.repeat(word_counts)
    salts = (
        arrays.concat_ranges(word_counts * MIN_ITEM_WORDS, word_counts).view(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    word_hashes = arrays.mix64(words[positions] + salts).view(np.int64)
    text_hashes = arrays.sum_lists(
        word_hashes, arrays.lengths_to_offsets(word_counts)
    ).repeat(word_counts)
    allows_mismatch = (lengths - 1) * WINDOW_WORDS >= lengths * MIN_MATCHING_WORDS
    return positions, arrays.mix64(
        (text_hashes - word_hashes * allows_mismatch).view(np.uint64) + salts
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit blocks.

    Probes use double hashing: they start at a seed's high 32 bits and step by its low 32 bits.
    """
    num_bits = min(
        1 << (BLOOM_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    high = F.shiftrightunsigned("seed", 32)
    low = F.col("seed").bitwiseAND(2**32 - 1)

    def get_bit_index(probe_index: int) -> Column:
        return (high + probe_index * low).bitwiseAND(num_bits - 1)

    blocks = (
        seeds.select(
            F.explode(F.array(*map(get_bit_index, range(_BLOOM_PROBES)))).alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that the Bloom filter might contain."""
    positions = np.arange(len(seeds))
    bit_indices = (seeds >> 32).view(np.int64)
    for _ in range(_BLOOM_PROBES):
        bit_indices = bit_indices & (64 * len(bloom) - 1)
        hits = (bloom[bit_indices >> 6] >> (bit_indices & 63) & 1).nonzero()[0]
        positions = positions[hits]
        bit_indices = bit_indices[hits] + (seeds[positions] & (2**32 - 1)).view(
            np.int64
        )
    return positions


def _verify_candidates(
    words: pa.Array, item_words: pa.Array, shifts: pa.Array, needed: pa.Array
) -> pa.Array:
    """Compare each pair of aligned tiles over a sliding window.

    Return the highest match count of any window, and the position of the first matching word in a
    window with at least ``needed`` matches.
    """
    doc_tiles, item_tiles = (
        arrays.flatten_texts(tiles)[0].view(np.uint64).reshape(-1, _PADDED_TILE_WORDS)
        for tiles in (
            words,
            item_words,
        )
    )
    item_indices = np.arange(_PADDED_TILE_WORDS) + shifts.to_numpy()[:, None]
    clipped = item_indices.clip(0, _PADDED_TILE_WORDS - 1)
    is_match = (
        (doc_tiles == np.take_along_axis(item_tiles, clipped, 1))
        & (doc_tiles != 0)
        & (item_indices == clipped)
    )
    prefix_sums = np.pad(is_match.cumsum(1, dtype=np.int32), ((0, 0), (1, 0)))
    match_counts = prefix_sums[:, WINDOW_WORDS:] - prefix_sums[:, :-WINDOW_WORDS]
    first_window = (match_counts >= needed.to_numpy()[:, None]).argmax(1)
    first_match = (
        (is_match & (np.arange(_PADDED_TILE_WORDS) >= first_window[:, None]))
        .argmax(1)
        .astype(np.int32)
    )
    return pa.StructArray.from_arrays(
        [match_counts.max(1), first_match], ["agreeing", "place"]
    )
