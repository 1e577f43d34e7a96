"""Tests comparing suffix sorting and repeat removal with brute force on synthetic texts."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import collect_by_key
from tests.llm import brute_force
from tests.llm.samples import mutate_text, create_documents_df, generate_text
from tillhouse.llm import queries, repeats
from tillhouse.llm.corpus import read
from tillhouse.llm.induced_sort import sort_suffixes
from tillhouse.llm.spill import SpillStore, SuffixQueue


def make_edge_case_texts() -> list[list[int]]:
    rng, fibonacci = random.Random(3), [[1], [1, 2]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_texts = [rng.choices(range(1, size), k=150) for size in (3, 4, 9)]
    runs = [
        symbol for symbol in random_texts[1][:30] for _ in range(rng.randint(1, 15))
    ]
    bitonic = [*range(1, 9), *range(8, 0, -1)]
    return [
        [1],
        [2] * 100,
        [1, 2, 3] * 50,
        bitonic,
        fibonacci[-1],
        runs,
        *random_texts,
        random_texts[2] * 3,
    ]


@pytest.mark.parametrize("capacity", [5, 64, 10**6])
@pytest.mark.parametrize("symbols", make_edge_case_texts())
def test_induced_sort_builds_suffix_and_lcp_arrays(tmp_path, symbols, capacity):
    text = [*symbols, 0]
    chunks = sort_suffixes(
        np.array(text, np.int16), 9, SpillStore(str(tmp_path), capacity)
    )
    actual = [
        triple
        for positions, lcps in chunks
        for triple in zip(positions, positions[1:], lcps)
    ]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert actual == [
        (a, b, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(suffix_array)
    ]
    assert not list(tmp_path.iterdir())


def test_suffix_queue_spills_later_ranks_to_disk(tmp_path):
    queue = SuffixQueue(1000, np.int32, SpillStore(tmp_path.as_uri(), 50))
    ranks = np.random.default_rng(0).permutation(1000)
    queue.push(ranks, 2 * ranks, 3 * ranks)
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) > 900 * 12
    positions, lcps = map(np.concatenate, zip(*queue.drain()))
    assert (positions.tolist(), lcps.tolist()) == (
        [*range(0, 2000, 2)],
        [*range(0, 3000, 3)],
    )


def test_spilling_reduces_peak_memory_of_shard_sort(tmp_path):
    spill = SpillStore(str(tmp_path), 2**12)
    length = 2**18
    text = spill.zeros(length, np.int16)
    text[:-1] = np.random.default_rng(0).integers(1, 5, length - 1)

    def measure_peak_bytes(capacity: int) -> int:
        tracemalloc.start()
        assert sum(
            len(lcps)
            for _, lcps in sort_suffixes(text, 5, SpillStore(str(tmp_path), capacity))
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(spill.capacity) < measure_peak_bytes(length) / 8


@pytest.mark.parametrize(
    ("width", "hot"), [(400, 256), (23, 3)], ids=["plain", "hot anchors"]
)
def test_find_repeats_matches_brute_force_on_edge_cases(spark, monkeypatch, width, hot):
    monkeypatch.setattr(repeats, "HOT_OCCURRENCES", hot)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 30_000)
    rng = random.Random(2)
    base = generate_text("base", 300, letters="aéöü商")
    exact, short, adjacent = (
        generate_text(seed, 200)[:width] for seed in ("exact", "short", "touching")
    )
    texts = [
        *(mutate_text(base, rng, rng.randrange(4)) for _ in range(40)),
        *(
            f"{generate_text(i, 20)}\n{generate_text('passage', 80)}{i}"
            for i in range(20)
        ),
        *(
            f"<{exact}>",
            f"[{exact}{adjacent}]",
            adjacent,
            f"<{short[1:]}>",
            f"[{short[1:]}]",
        ),
        *(
            "x" * width,
            "y" * (width + 1),
            "ab " * width,
            f"{generate_text('own', 99)} | " * 2,
            None,
            "",
        ),
        *(f"{i}{'of the ' * (width // 7 + i % 5)}{i}" for i in range(15)),
        *(("xyz" * width)[i : i + width + i % 4] for i in range(5)),
        generate_text("long", 100_000) + base[:700],
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text("twice", 99))] * 2,
        (-1, base),
        (None, base[:900]),
    ]
    actual = repeats.find_repeats(
        create_documents_df(spark, rows), width, memory_items=2**12
    ).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], width)
    assert Counter(
        (row.doc_id, bytes(row.kept), *map(tuple, row.spans)) for row in actual
    ) == Counter(
        (doc_id, retained_bytes, *spans)
        for (doc_id, _), (spans, retained_bytes) in zip(rows, expected)
    )


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    texts = collect_by_key(read(spark, small_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            texts.items(), brute_force.remove_repeated_spans(texts.values(), 400)
        )
    }
    columns = "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert (
        collect_by_key(queries.repeated_bytes(spark, small_dir), "doc_id", *columns)
        == expected
    )


def test_remove_repeats_preserves_valid_utf8_and_short_passages(spark):
    passage = generate_text("passage", 60)
    few_words = "|" + generate_text("few", 10).replace(" ", "_" * 30) + "|"
    texts = [
        f"a é{passage}è b",
        f"c ©{passage}é d",
        passage,
        f"1{few_words}",
        f"2{few_words}",
        None,
        "",
    ]
    documents = create_documents_df(
        spark, [(n, text, "xx", None, -1) for n, text in enumerate(texts)]
    )
    deduplicated_df = repeats.remove_repeats(documents, min_bytes=240, min_words=50)
    assert deduplicated_df.columns == documents.columns
    unchanged = {doc_id: (texts[doc_id], -1) for doc_id in range(3, 7)}
    assert (
        collect_by_key(deduplicated_df, "doc_id", "text", "n_chars")
        == {0: ("a  b", 4), 1: ("c  d", 4)} | unchanged
    )
