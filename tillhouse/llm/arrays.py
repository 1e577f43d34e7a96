"""Arrow batch and flat NumPy array utilities shared by the operators' tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of text a task processes at a time. A larger row is processed whole.
SLICE_BYTES = 2**19

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to slices of each Arrow batch to produce the columns of ``schema``.

    Slices are sized by the byte length of ``text``, or by the sum of the ``sized_by`` column.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if sized_by:
                offsets = lengths_to_offsets(batch[sized_by].to_numpy())
            else:
                _, offsets = flatten_texts(batch["text"])
            for row_slice in slice_by_bytes(offsets):
                yield pa.record_batch(
                    list(transform(batch[row_slice])), schema=arrow_schema
                )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(offsets: np.ndarray) -> list[slice]:
    """Split rows into slices of about ``SLICE_BYTES``, given their byte offsets."""
    return [
        slice(*bounds)
        for bounds in pairwise(find_group_offsets(offsets[:-1] // SLICE_BYTES).tolist())
    ]


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans; an empty list sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_group_offsets(keys: np.ndarray, *other_keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in every key array."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    for values in other_keys:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
