"""Vectorized word splitting and hashing for text batches, avoiding a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = build_translation_table(string.whitespace)
PUNCTUATION_TABLE = build_translation_table(string.whitespace + string.punctuation)


def hash_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word as a flat array with per-text offsets."""
    data, offsets = flatten_texts(texts)
    normalized = b" ".join([b"", *np.split(data, offsets[1:-1]), b" " * 8]).translate(
        translation_table
    )
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash words in 8-byte chunks. Most words fit in a single chunk.
    chunks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    hashes = mix64(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[word_indices] + chunk_offsets]
        & _LOW_BYTES[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    tail_chunks = mix64(
        mix64(tail_chunks) + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_words] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(tail_counts)[:-1]
    )
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
