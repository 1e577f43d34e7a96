"""Tests comparing incremental token counts with full re-encoding on synthetic texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key, create_df
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries, token_counts, token_tree
from tillhouse.llm.corpus import read
from tillhouse.llm.token_tree import TokenTree
from tillhouse.sources.scratch import materialize

EDITS_SCHEMA = "doc_id bigint, edit_no int, start int, deleted int, inserted string"
TEXT_FRAGMENTS = [
    "the",
    "it",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "12",
    "!",
    "商",
    "😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.Vocabulary()


@settings(deadline=None, database=None, max_examples=300)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(0, 30), TEXT_STRATEGY), max_size=8
    ),
)
def test_tree_count_matches_full_encoding_after_each_edit(vocabulary, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_tree, "SEGMENT_CHARS", 3)
        tree = TokenTree.of(text, vocabulary.count)
        for start, deleted, inserted in [(0, 0, ""), *edits]:
            tree.edit(start, deleted, inserted, vocabulary.count)
            text = text[:start] + inserted + text[start + deleted :]
            assert "".join(tree.segments) == text
            assert (tree.chars[1], tree.tokens[1]) == (
                len(text),
                vocabulary.count(text),
            )


def test_edge_case_edits_to_stored_trees_reencode_only_nearby_segments(
    spark, vocabulary
):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, "one two"),
        (2, None),
        (3, long_text),
        *[(4, "same")] * 2,
        (None, "<|endoftext|>"),
        (5, ""),
    ]
    edits = [
        (1, 2, 0, 3, "three"),
        *[(1, 1, 3, 1, None)] * 2,
        (2, 1, None, None, "b"),
        (2, 1, None, None, "a"),
        (3, None, 300_000, 5, " edited "),
        (4, 1, 99, 99, "!"),
        (None, 1, 0, 5, "lost"),
        (6, 1, 0, 0, "no such document"),
    ]
    trees = with_conflicting_columns(
        materialize(
            token_counts.build_trees(create_documents_df(spark, rows), vocabulary)
        )
    )
    edited_df = token_counts.apply_edits(
        trees,
        with_conflicting_columns(create_df(spark, edits, EDITS_SCHEMA)),
        vocabulary,
    )
    actual = edited_df.select("*", token_counts.tree_text()).orderBy("doc_id").collect()
    edited_long_text = long_text[:300_000] + " edited " + long_text[300_005:]
    expected = [
        "<|endoftext|>",
        "threetwo",
        "ba",
        edited_long_text,
        "same!",
        "same!",
        "",
    ]
    assert [row.text for row in actual] == expected
    assert [row.n_tokens for row in actual] == list(map(vocabulary.count, expected))
    assert max(row.n_encoded_chars for row in actual) < 3 * token_tree.SEGMENT_CHARS


def test_applies_edits_in_order_across_multiple_batches(spark, vocabulary):
    rng = random.Random(0)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(3)}
    trees = token_counts.build_trees(
        create_documents_df(spark, list(texts.items())), vocabulary
    )
    edits = [
        (0, n // 3, rng.randrange(900), rng.randrange(9), generate_text(n, 1))
        for n in range(300)
    ]
    edits += [
        (0, 50, 7, 0, generate_text("larger than a script", 3000)),
        (1, 0, 0, 4, "once"),
    ]
    for doc_id, _, start, deleted, inserted in sorted(edits):
        texts[doc_id] = (
            texts[doc_id][:start] + inserted + texts[doc_id][start + deleted :]
        )

    def apply_in_batches(batch_bytes: int) -> dict:
        edits_df = create_df(spark, edits * 2, EDITS_SCHEMA)
        result_df = token_counts.apply_edits(trees, edits_df, vocabulary, batch_bytes)
        with_text_df = result_df.select("*", token_counts.tree_text())
        return collect_by_key(
            with_text_df, "doc_id", "text", "n_tokens", "n_encoded_chars"
        )

    small_batch_result = apply_in_batches(8000)
    assert small_batch_result == apply_in_batches(token_counts.EDIT_BATCH_BYTES)
    for doc_id, text in texts.items():
        assert small_batch_result[doc_id][:2] == (text, vocabulary.count(text))


def test_counts_tokens_in_long_whitespace_runs(vocabulary, monkeypatch):
    assert vocabulary.count("a" + "\n" * 2_000_000 + " word") == 1 + 1_000_000 + 1
    text = "a\n\n\n\n\n b  \t\xa0 \x1c\n\n\n\n\n"
    expected = vocabulary.count(text)
    monkeypatch.setattr(token_counts, "_LONGEST_BLANK", 2)
    assert vocabulary.count(text) == expected


def test_apply_edits_handles_empty_edits_and_empty_trees(spark, vocabulary):
    for rows, edits, expected in (
        ([(1, "a b")], [], {1: (2, 0)}),
        ([], [(1, 1, 0, 0, "a")], {}),
    ):
        trees = token_counts.build_trees(create_documents_df(spark, rows), vocabulary)
        edited_df = token_counts.apply_edits(
            trees, create_df(spark, edits, EDITS_SCHEMA), vocabulary
        )
        assert (
            collect_by_key(edited_df, "doc_id", "n_tokens", "n_encoded_chars")
            == expected
        )


def test_document_token_counts_query_matches_full_encoding(
    spark, small_dir, vocabulary
):
    texts = collect_by_key(read(spark, small_dir, "documents"), "doc_id", "text")
    counts = collect_by_key(
        queries.document_token_counts(spark, small_dir), "doc_id", "n_tokens"
    )
    assert counts == {doc_id: vocabulary.count(text) for doc_id, text in texts.items()}
    assert vocabulary.count("Hello world") == 2
