"""Test spaced-seed matching against a brute-force all-pairs comparison on synthetic text."""

import random
from collections import Counter
from itertools import combinations

from tests.helpers import collect_by_key, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    mutate_text,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.corpus import read
from tillhouse.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHING_WORDS,
    MIN_ITEM_WORDS,
    WINDOW_WORDS,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_seed_masks_cover_all_mismatch_positions():
    shifted_masks = [
        int(mask, 2) << shift
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for match_positions in combinations(range(WINDOW_WORDS), MIN_MATCHING_WORDS):
        bits = sum(1 << position for position in match_positions)
        assert any(bits & mask == mask for mask in shifted_masks)
    assert min(map(len, SEED_MASKS)) <= MIN_ITEM_WORDS


def test_overlaps_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 2**13)
    rng = random.Random(7)
    long_item = words("item", 300)
    items = [(count, generate_text(count, count)) for count in (7, 8, 12, 13, 17, 40)]
    items += [
        (1, " ".join(long_item)),
        (2, "la " * 90),
        (3, None),
        (4, ""),
        (5, "Él «dijo» 1 2 3 4 5 6"),
    ]
    excerpts = [
        " ".join(long_item[start : start + rng.randint(12, 30)])
        for start in range(0, 280, 4)
    ]
    texts = [
        *(
            f"{generate_text((n, 1), n)} {mutate_text(text, rng, n % 7)} {generate_text((n, 2), n % 3)}"
            for n, text in enumerate(excerpts)
        ),
        *(text for _, text in items),
        *(mutate_text(text, rng, 1) for _, text in items[:6]),
        items[5][1].upper().replace(" ", " —\n"),
        "éL, DIJO: 1-2-3-4-5-6",
        f"{generate_text('long', 100_000)} {items[4][1]}",
        *(" ".join(long_item[start : start + 10]) for start in (0, 10)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[0])]
    benchmark = with_conflicting_columns(
        create_df(spark, items + items[:3], BENCHMARK_SCHEMA)
    )
    actual = decontamination.find_contamination(
        create_documents_df(spark, rows), benchmark
    ).collect()

    def get_expected_overlaps(text):
        matches = (
            (item_id, brute_force.find_overlap(text, item)) for item_id, item in items
        )
        return sorted((item_id, *match) for item_id, match in matches if match)

    expected = Counter((doc_id, *get_expected_overlaps(text)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, *map(tuple, row.overlaps)) for row in actual) == expected
    )
    assert 20 < sum(row.contaminated for row in actual) < len(rows) - 20


def test_short_items_match_within_edit_tolerance_at_any_position(spark):
    max_edits_by_length = dict(enumerate([0] * 4 + [1] * 4 + [2] * 4 + [3] * 4, 1))
    cases = []
    for count, max_edits in max_edits_by_length.items():
        item, prefix = words(count, count), words("before", 60) * (count >= 8)
        for num_edits in range(max_edits + 2):
            for edit_positions in combinations(range(count), num_edits):
                text = prefix + [
                    "0" if n in edit_positions else word for n, word in enumerate(item)
                ]
                first_match = len(prefix) + min(
                    set(range(count + 1)) - set(edit_positions)
                )
                overlaps = [(count, count - num_edits, first_match)] * (
                    num_edits <= max_edits
                )
                cases.append((" ".join(text), overlaps))
    cases.append((f"{generate_text(7, 7)} {generate_text('after', 9)}", []))
    documents = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    benchmark = create_df(
        spark,
        [(count, generate_text(count, count)) for count in max_edits_by_length],
        BENCHMARK_SCHEMA,
    )
    actual = sorted(decontamination.find_contamination(documents, benchmark).collect())
    assert [list(map(tuple, row.overlaps)) for row in actual] == [
        case[1] for case in cases
    ]


def test_null_id_item_matches_and_empty_benchmark_drops_nothing(spark):
    documents = create_documents_df(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30)), (3, None)]
    )
    for items, expected_ids in (
        ([(None, generate_text(1, 30))], {2, 3}),
        ([], {1, 2, 3}),
    ):
        clean_df = decontamination.drop_contaminated(
            documents, create_df(spark, items, BENCHMARK_SCHEMA)
        )
        assert clean_df.columns == documents.columns
        assert {row["doc_id"] for row in collect_rows(clean_df)} == expected_ids


def test_benchmark_overlaps_query_matches_brute_force(spark, small_dir):
    texts = collect_by_key(read(spark, small_dir, "documents"), "doc_id", "text")
    items = collect_by_key(read(spark, small_dir, "benchmark"), "item_id", "text")
    actual = collect_by_key(
        queries.benchmark_overlaps(spark, small_dir), "doc_id", "item_ids"
    )
    assert any(actual.values())
    assert actual == {
        doc_id: [
            item_id
            for item_id in sorted(items)
            if brute_force.find_overlap(text, items[item_id])
        ]
        for doc_id, text in texts.items()
    }
