"""Score document quality with a factorisation machine.

The features are a document's hashed words, structural statistics and selected metadata. The model
also learns pairwise feature interactions, so the effect of a statistic can depend on the length of
the text or the words it contains.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.factorisation import FactorisationMachine, SparseRows
from tillhouse.llm.words import hash_words

MAX_TRAINING_ROWS = 10_000
MIN_SCORE = 0.3

_WORD_BITS = 17
_METADATA_FEATURES = 2**12
# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"-",
    "!?",
    "#$%&*+=@^_`|~\\",
    "()[]{}<>/",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
# Each statistic is encoded both as a numeric feature and as a one-hot over _RANGES bins.
_STATISTICS, _RANGES = len(_BYTE_CLASSES) + 5, 12
_STATISTICS_OFFSET = 2**_WORD_BITS + _METADATA_FEATURES
_NUM_FEATURES = _STATISTICS_OFFSET + _STATISTICS * (1 + _RANGES)


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality. Null is scored as empty."""
        machine = self.machine

        @F.arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            chunks = arrays.slice_by_bytes(arrays.flatten_texts(texts)[1])
            scores = [
                machine.probabilities(features(texts[chunk], metadata[chunk]))
                for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the score.
        return score.asNondeterministic()(
            "text", _hash_metadata_features(self.metadata)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train a model on ``labels``, which assigns a ``quality`` of 0 or 1 by ``doc_id``.

    The model is fitted on a deterministic sample of at most ``max_training_rows`` labelled
    documents, without truncation. ``metadata`` expressions are treated as categorical features, with
    null as its own category.

    Labels are ignored if they are not 0 or 1, have a null ``doc_id`` or match no document. Examples
    are deduplicated by ``doc_id``, using the mean label and the greatest text. Other columns are
    ignored. With no labels, every text scores 0.5.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    sampled_labels = (
        mean_labels.toDF("doc_id", "label")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        documents.select(
            "doc_id",
            F.struct("text", _hash_metadata_features(metadata)).alias("example"),
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "label", "example.*")
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        rows = features(batch["text"], batch["metadata"])
        list_arrays = (
            arrays.to_list_array(values, rows.offsets)
            for values in (rows.features, rows.values)
        )
        return [batch["doc_id"], batch["label"], *list_arrays]

    schema = "doc_id bigint, label double, features array<int>, values array<float>"
    sample = (
        arrays.map_text_batches(examples, extract_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    rows = SparseRows(
        arrays.flatten_lists(sample["features"])[0],
        *arrays.flatten_lists(sample["values"]),
    )
    return QualityModel(
        FactorisationMachine.fit(rows, sample["label"].to_numpy(), _NUM_FEATURES),
        metadata,
    )


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, scoring each row independently. Empty input yields no rows."""
    return documents.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    return documents.filter(model.score() >= min_score)


def features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature row for each text. Each row's word features have unit L2 norm."""
    words, offsets = hash_words(texts)
    word_rows = arrays.offsets_to_list_indices(offsets)
    lengths = np.maximum(np.diff(offsets), 1)
    rows, buckets, counts = _tally(word_rows, words, _WORD_BITS)
    word_values = np.sqrt(counts / lengths[rows])

    max_word_repeats = np.zeros(len(texts))
    np.maximum.at(max_word_repeats, rows, counts - 1.0)
    is_adjacent_repeat = (words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])
    is_trigram = word_rows[2:] == word_rows[:-2]
    trigrams = (
        (words[2:] * arrays.GOLDEN_RATIO_64 + words[1:-1]) * arrays.GOLDEN_RATIO_64
        + words[:-2]
    )[is_trigram]
    trigram_rows, _, trigram_counts = _tally(word_rows[2:][is_trigram], trigrams, 40)
    repeat_counts = (
        max_word_repeats,
        np.bincount(word_rows[1:], is_adjacent_repeat, len(texts)),
        np.bincount(rows, counts - 1, len(texts)),
        np.bincount(trigram_rows, trigram_counts - 1, len(texts)),
    )
    ratios = np.column_stack(
        (_byte_class_ratios(texts), np.array(repeat_counts).T / lengths[:, None])
    )
    statistics = np.column_stack(
        (np.sqrt(ratios), np.log2(np.diff(offsets) + 1).clip(0, 16) / 16)
    )

    numeric_ids = np.broadcast_to(
        np.arange(_STATISTICS_OFFSET, _NUM_FEATURES, 1 + _RANGES), statistics.shape
    )
    bin_ids = numeric_ids + 1 + (statistics * _RANGES).astype(int).clip(0, _RANGES - 1)
    metadata_ids = 2**_WORD_BITS + arrays.flatten_lists(metadata)[0].reshape(
        len(texts), -1
    )
    fixed_ids = np.hstack((numeric_ids, bin_ids, metadata_ids))
    fixed_values = np.hstack(
        (
            2 * statistics,
            np.full(bin_ids.shape, 0.25),
            np.full(metadata_ids.shape, 0.25),
        )
    )

    row_offsets = rows.searchsorted(np.arange(len(offsets)))
    insert_positions = row_offsets[:-1].repeat(fixed_ids.shape[1])
    return SparseRows(
        np.insert(buckets, insert_positions, fixed_ids.ravel()).astype(np.int32),
        np.insert(word_values, insert_positions, fixed_values.ravel()).astype(
            np.float32
        ),
        row_offsets + fixed_ids.shape[1] * np.arange(len(offsets)),
    )


def _hash_metadata_features(metadata: Sequence[Column]) -> Column:
    """Hash each expression to one feature ID, using a separate bucket range per expression."""
    num_buckets = _METADATA_FEATURES // max(len(metadata), 1)
    feature_ids = (
        n * num_buckets + F.pmod(F.xxhash64(value), F.lit(num_buckets))
        for n, value in enumerate(metadata)
    )
    return F.array(*feature_ids).cast("array<int>").alias("metadata")


def _tally(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, bucket) pairs and their counts. A bucket is a hash's top ``bits``."""
    keys = np.sort(row_indices << bits | (hashes >> (64 - bits)).view(np.int64))
    offsets = arrays.find_group_offsets(keys)
    keys = keys[offsets[:-1]]
    return keys >> bits, keys & (2**bits - 1), np.diff(offsets)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_texts(texts)
    num_classes = 1 + len(_BYTE_CLASSES)
    flat_indices = np.repeat(
        num_classes * np.arange(len(texts)), np.diff(offsets)
    ) + _BYTE_CLASS_LOOKUP.take(data)
    counts = np.bincount(flat_indices, minlength=num_classes * len(texts)).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]
