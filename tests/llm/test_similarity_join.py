"""Tests comparing the Jaccard similarity join with all-pairs brute force on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key, collect_rows
from tests.llm import brute_force
from tests.llm.samples import mutate_text, create_documents_df, generate_text, words
from tillhouse.llm import queries, similarity_join
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.corpus import read
from tillhouse.llm.set_index import (
    BlockIndex,
    OverlapCounter,
    PackedSets,
    find_similar_sets,
)

RESULT_COLUMNS = "n_shingles", "component_id", "n_links"


def make_sets(token_sets: list[set[int]], sides: list[int] | None = None) -> PackedSets:
    lengths = np.array(list(map(len, token_sets)))
    tokens = np.concatenate(list(map(sorted, token_sets)))
    return PackedSets(
        tokens,
        lengths_to_offsets(lengths),
        lengths,
        lengths,
        np.array(sides or [0] * len(token_sets)),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1)
)
def test_shingle_hashes_map_one_to_one_to_shingles(texts):
    hashes, offsets = similarity_join.shingle_sets(pa.array(texts, pa.string()), 2)
    expected = [brute_force.shingles(text, 2) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 1)), min_size=1
    ),
    st.integers(1, 100),
)
def test_finds_all_similar_pairs_in_tile_with_first_shared_token(tile, threshold_pct):
    token_sets, sides = map(list, zip(*tile))
    actual = {
        (i, j): position
        for i, matches, positions in find_similar_sets(
            make_sets(token_sets, sides), threshold_pct
        )
        for j, position in zip(matches, positions)
    }
    assert actual == {
        (i, j): sorted(left).index(min(left & right))
        for i, left in enumerate(token_sets)
        for j, right in enumerate(token_sets)
        if i != j and sides[i] + sides[j] == max(sides)
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def test_block_index_applies_positional_filter():
    probe = set(range(10, 20))
    late_match = {0, 1, 10, *range(30, 37)}
    early_match = {10, *range(40, 49)}
    candidates, _ = BlockIndex(make_sets([probe, late_match, early_match]), 80).probe(
        0, 0
    )
    assert candidates.tolist() == [2]


def test_near_duplicate_overlaps_are_derived_from_one_pivot():
    token_sets = [set(range(100)) - {token} for token in range(20)]
    overlaps = OverlapCounter(make_sets(token_sets))
    for i, left in enumerate(token_sets):
        assert overlaps.of(i, np.arange(20)).tolist() == [
            len(left & right) for right in token_sets
        ]
    assert overlaps.derived == 19


def test_links_match_brute_force_for_edge_cases_and_multi_tile_hot_group(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity_join, "BLOCK_NODES", 3)
    rng = random.Random(1)
    hot_text = generate_text("hot", 120)
    chain_words = words("chain", 200)
    boundary_words = words("e", 23)
    texts = [
        *(mutate_text(hot_text, rng, rng.randrange(4)) for _ in range(150)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)),
        *(f"{generate_text('footer', 30)} {generate_text(i, i)}" for i in range(40)),
        *(" ".join(boundary_words[:length]) for length in (23, 20)),
        *(
            None,
            None,
            "",
            " \n",
            "Two words",
            "two\tWORDS ",
            "É b",
            "é b",
            "a " * 9,
            "a " * 4,
        ),
        *(mutate_text(generate_text("long", 60_000), rng, 50) for _ in range(2)),
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    linked_df = similarity_join.link_documents(
        create_documents_df(spark, list(texts.items())), 4, 85
    )
    assert collect_by_key(
        linked_df, "doc_id", *RESULT_COLUMNS
    ) == brute_force.find_near_duplicates(texts, 4, 85)


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    texts = collect_by_key(read(spark, small_dir, "documents"), "doc_id", "text")
    actual = collect_by_key(
        queries.near_duplicate_groups(spark, small_dir), "doc_id", *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicates(texts, 4, 85)
    assert any(n_links for *_, n_links in actual.values())


def test_deduplication_finds_links_missed_within_subgroups(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "PARTY_NODES", 2)
    monkeypatch.setattr(similarity_join, "BLOCK_NODES", 2)
    rng = random.Random(2)
    hot_text = generate_text("hot", 150)
    chain_words = words("chain", 300)
    # A text with three mutations is similar to only a few others; with more, it matches none.
    texts = [mutate_text(hot_text, rng, rng.randint(1, 5)) for _ in range(250)]
    texts += [mutate_text(text, rng, 2) for text in texts[:80]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    component_ids = {
        component
        for _, component, _ in brute_force.find_near_duplicates(texts, 5, 80).values()
    }
    deduplicated_df = similarity_join.drop_near_duplicates(
        create_documents_df(spark, list(texts.items()))
    )
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == sorted(
        component_ids
    )
    assert 50 < len(component_ids) < 200


def test_deduplication_comparisons_are_linear_in_hot_group_size(spark, monkeypatch):
    original_join_tiles = similarity_join._join_tiles
    comparisons = []

    def spy_join_tiles(tiles, *args, **kwargs):
        sizes = tiles.groupBy("home", "tile").count().collect()
        comparisons.extend(tile["count"] ** 2 for tile in sizes)
        return original_join_tiles(tiles, *args, **kwargs)

    monkeypatch.setattr(similarity_join, "_join_tiles", spy_join_tiles)
    monkeypatch.setattr(similarity_join, "PARTY_NODES", 16)
    rng = random.Random(3)
    hot_text = generate_text("hot", 250)
    texts = [mutate_text(hot_text, rng, 2) for _ in range(2000)]
    deduplicated_df = similarity_join.drop_near_duplicates(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert [row["doc_id"] for row in collect_rows(deduplicated_df)] == [0]
    assert sum(comparisons) < 100 * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (1, None),
        (2, ""),
    ]
    documents = create_documents_df(spark, rows)
    deduplicated_df = similarity_join.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    actual = Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    )
    assert actual == Counter(
        [(7, text_a), (7, text_b), (None, text_c), (1, None), (2, "")]
    )
