"""Identify a text's language by finding the per-language dictionary that compresses it best."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.corpus import sanitize_text
from tillhouse.operators.dedup import top_per_key
from tillhouse.sources.constants import constant_rows

UNDETERMINED = "und"
# Minimum relative size reduction over the second-best dictionary required to accept a prediction.
MIN_MARGIN = 0.02
# Limits on the size of the training sample and of the model, which is sent to every task.
MAX_TRAINING_TEXTS = 512
DICTIONARY_BYTES = 2**17
MAX_LANGUAGES = 256

# Compress in chunks of this size so that matches within the text don't outweigh the dictionary.
_PART_BYTES = 512
_PASSAGE_BYTES = 160
# Compressible padding prevents zstandard from storing very short texts uncompressed.
_PADDING = bytes(64)
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 2,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "write_content_size": False,
}


def train_dictionaries(
    documents_df: DataFrame,
    training_texts: int = MAX_TRAINING_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from passages sampled throughout its texts.

    Uses a deterministic random sample of at most ``training_texts`` distinct texts per language.
    Rows with a null ``lang`` or no letters are skipped, and other columns are ignored. Empty input
    returns an empty dict.
    """
    texts_df = documents_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", F.xxhash64("text").alias("draw"), sanitize_text("text")
    )
    counts = (
        texts_df.groupBy("lang").agg(F.count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts_df = constant_rows(
        documents_df.sparkSession, counts, "lang string, texts bigint"
    )
    candidates_df = texts_df.join(F.broadcast(counts_df), "lang").filter(
        F.pmod("draw", "texts") < training_texts
    )
    deduped_df = candidates_df.dropDuplicates(["lang", "draw"])
    sample_df = top_per_key(deduped_df, ["lang"], ["draw"], training_texts, "rank")

    def extract_passages(batch: pa.RecordBatch) -> list:
        passages = [
            _sample_passages(text, dictionary_bytes)
            for text in _normalize_texts(batch["text"])
        ]
        return [batch["lang"], batch["draw"], passages]

    passages_df = arrays.map_text_batches(
        sample_df, extract_passages, "lang string, draw bigint, passages array<binary>"
    )
    # Select passages round-robin across texts so that long texts are not overrepresented.
    exploded_df = passages_df.select(
        "lang", "draw", F.posexplode("passages").alias("turn", "passage")
    )
    max_passages = math.ceil(dictionary_bytes / _PASSAGE_BYTES)
    selected_df = top_per_key(
        exploded_df, ["lang"], ["turn", "draw"], max_passages, "rank"
    )
    dictionaries = defaultdict(bytes)
    for lang, _, passage in sorted(
        selected_df.select("lang", "rank", "passage").collect()
    ):
        dictionaries[lang] += passage
    return dict(dictionaries)


def identify_languages(
    documents_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin``, ``score`` and the predicted ``lang`` per row.

    ``margin`` is the fraction of bytes the best dictionary saves relative to the second best;
    ``lang`` is ``und`` when it is below ``min_margin``. ``score`` is the best language's softmax
    weight, from 0 to 1. Ties are broken by language name and have a margin of 0. With only one
    language, the margin is 1.

    If the text is null or has no letters, or ``dictionaries`` is empty, both language columns are
    ``und`` and the score is 0. Each row is classified independently on its full text, regardless
    of ``doc_id``. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    compressors = _LanguageCompressors(dictionaries)

    def classify_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *zip(*map(compressors.judge, _normalize_texts(batch["text"]))),
        ]

    text = F.when(_has_letter(), sanitize_text("text")).alias("text")
    texts_df = documents_df.select(F.col("doc_id").cast("bigint"), text)
    schema = "doc_id bigint, best_lang string, margin double, score double"
    predicted_lang = F.when(
        F.col("margin") >= min_margin, F.col("best_lang")
    ).otherwise(UNDETERMINED)
    return arrays.map_text_batches(texts_df, classify_batch, schema).withColumn(
        "lang", predicted_lang
    )


class _LanguageCompressors:
    """One compressor per language, initialized lazily in the task that uses it."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._names = sorted(dictionaries)
        self._contents = [dictionaries[lang] for lang in self._names]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
        compressors = []
        for content in self._contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

    def judge(self, text: bytes | None) -> tuple[str, float, float]:
        if text is None or not self._names:
            return UNDETERMINED, 0.0, 0.0
        chunks = [chunk + _PADDING for chunk in _parts(text, _PART_BYTES)]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_size, second_size, *_ = *sorted(sizes), math.inf
        # Random variation in compressed size is roughly the square root of the size.
        weights = np.exp(8 * (best_size - np.array(sizes)) / math.sqrt(best_size))
        return (
            self._names[sizes.index(best_size)],
            1 - best_size / second_size,
            float(1 / weights.sum()),
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> list[bytes | None]:
    """Normalize each text to lowercase words surrounded by spaces.

    Case, digits and punctuation carry little information about the language.
    """
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )
    return pc.binary_join_element_wise("", words, "", " ").cast(pa.binary()).to_pylist()


def _parts(text: bytes, chunk_size: int) -> Iterable[bytes]:
    return (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )


def _sample_passages(text: bytes, dictionary_bytes: int) -> list[bytes]:
    """Return a text's distinct passages in hash order, up to the capacity of a dictionary."""
    shuffled = sorted(set(_parts(text, _PASSAGE_BYTES)), key=xxhash.xxh3_128_digest)
    return shuffled[: math.ceil(dictionary_bytes / _PASSAGE_BYTES)]
