"""Update token counts incrementally after edits, without re-encoding whole documents.

:func:`build_trees` encodes a corpus once into a table of segment trees, which can be persisted.
:func:`apply_edits` returns an updated table, re-encoding only the segments affected by the edits.
"""

import base64
import os
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import map_text_batches
from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.token_tree import TokenTree
from tillhouse.operators.running import sum_before, with_running
from tillhouse.sources.scratch import Workspace, materialize

# Target size of a document's edit batch. Each edit counts as its text size plus _EDIT_BYTES.
EDIT_BATCH_BYTES = 2**23
_EDIT_BYTES = 64

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a whitespace pre-token. One far beyond _LONGEST_BLANK overflows tiktoken's regex engine.
_BLANK = re.compile(r"[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])")
_LONGEST_BLANK = 100_000

_TREE_SCHEMA = """doc_id bigint, n_tokens bigint, n_chars bigint, n_encoded_chars bigint,
    segments array<string>, char_sums array<int>, token_sums array<int>"""


class Vocabulary:
    """A BPE vocabulary loaded from a ranks file, by default in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and serialized to the tasks. Special tokens are treated as
    ordinary text.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._ranks = file.read_bytes()

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._splitting_at(PRE_TOKEN_PATTERN)

    def _splitting_at(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        n_tokens, start = 0, 0
        for whitespace in _BLANK.finditer(text) if len(text) > _LONGEST_BLANK else ():
            if len(whitespace[0]) > _LONGEST_BLANK:
                n_tokens += len(
                    self._encoding.encode_ordinary(text[start : whitespace.start()])
                )
                n_tokens += len(
                    self._splitting_at(r"\s+").encode_ordinary(whitespace[0])
                )
                start = whitespace.end()
        return n_tokens + len(self._encoding.encode_ordinary(text[start:]))


def build_trees(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_chars``, ``n_encoded_chars`` and tree.

    Null text is treated as empty and has no tokens. Each row is counted independently, regardless
    of its ``doc_id`` or length. Other columns are ignored, and empty input produces empty output.
    """

    def build_batch(batch: pa.RecordBatch) -> list:
        trees = [
            TokenTree.of(text, vocabulary.count) for text in batch["text"].to_pylist()
        ]
        return _to_tree_columns(batch, trees, [tree.chars[1] for tree in trees])

    return map_text_batches(
        documents.select(_doc_id(), sanitize_text("text")), build_batch, _TREE_SCHEMA
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    batch_bytes: int = EDIT_BATCH_BYTES,
) -> DataFrame:
    """Apply edits to the trees, reporting the re-encoded character count in ``n_encoded_chars``.

    Each edit replaces ``deleted`` characters at the zero-based offset ``start`` of document
    ``doc_id`` with the text ``inserted``. Edits are applied sequentially in ascending ``edit_no``
    order. Ties are broken by ``start``, ``deleted`` and ``inserted``, nulls first, and duplicate
    edits are applied once. Null ``start`` and ``deleted`` values default to 0, null text is treated
    as empty, and ranges are clamped to the text. Edits with no matching tree, including those with
    a null ``doc_id``, are ignored. Trees that share a ``doc_id`` all receive its edits.

    Edits are split into batches of about ``batch_bytes`` so that no task holds all edits of a
    heavily edited document. Only trees with more than one batch need additional passes.
    """

    def update_trees(batch: pa.RecordBatch) -> list:
        columns = (
            batch[name].to_pylist() for name in ("segments", "char_sums", "token_sums")
        )
        batch_trees = list(map(TokenTree, *columns))
        encoded_chars = [
            sum(
                tree.edit(
                    edit["start"], edit["deleted"], edit["inserted"], vocabulary.count
                )
                for edit in tree_edits or ()
            )
            for tree, tree_edits in zip(batch_trees, batch["edits"].to_pylist())
        ]
        return _to_tree_columns(
            batch, batch_trees, batch["n_encoded_chars"].to_numpy() + encoded_chars
        )

    def apply_edit_batch(df: DataFrame, batch_id: int) -> DataFrame:
        current_edits = edit_batches.filter(F.col("turn") == batch_id).drop("turn")
        return map_text_batches(
            df.join(current_edits, "doc_id", "left"),
            update_trees,
            _TREE_SCHEMA,
            sized_by="n_chars",
        )

    edit_batches = _batch_edits(edits, batch_bytes)
    df = trees.select("doc_id", "n_chars", "segments", "char_sums", "token_sums")
    edited = apply_edit_batch(df.withColumn("n_encoded_chars", F.lit(0)), 0)
    remaining = edit_batches.filter(F.col("turn") > 0)
    batch_ids = sorted(
        batch_id for (batch_id,) in remaining.select("turn").distinct().collect()
    )
    if not batch_ids:
        return edited
    edited = materialize(edited)
    pending, completed = (
        edited.join(remaining, "doc_id", how) for how in ("left_semi", "left_anti")
    )
    for batch_id in batch_ids:
        pending = materialize(apply_edit_batch(pending, batch_id))
    return completed.union(pending)


def tree_text() -> Column:
    """Return a column that reconstructs the text from a tree's segments."""
    return F.array_join("segments", "").alias("text")


def _batch_edits(edits: DataFrame, batch_bytes: int) -> DataFrame:
    """Group edits into sorted ``edits`` arrays by ``doc_id`` and batch number (``turn``)."""
    order_by = ["edit_no", "start", "deleted", "inserted"]
    range_columns = (F.zeroifnull(name).alias(name) for name in ("start", "deleted"))
    edits = edits.select(
        _doc_id(), "edit_no", *range_columns, sanitize_text("inserted")
    )
    running_bytes = {"before": sum_before(F.octet_length("inserted") + _EDIT_BYTES)}
    with Workspace(edits.sparkSession) as work:
        distinct_edits = work.store(edits.dropna(subset="doc_id").distinct())
        return work.keep(
            with_running(distinct_edits, running_bytes, order_by, ["doc_id"])
            .groupBy("doc_id", F.floor(F.col("before") / batch_bytes).alias("turn"))
            .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("edits"))
        )


def _doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def _to_tree_columns(
    batch: pa.RecordBatch, trees: list[TokenTree], encoded_chars: Sequence[int]
) -> list:
    return [
        batch["doc_id"],
        [tree.tokens[1] for tree in trees],
        [tree.chars[1] for tree in trees],
        encoded_chars,
        [tree.segments for tree in trees],
        [tree.chars for tree in trees],
        [tree.tokens for tree in trees],
    ]
