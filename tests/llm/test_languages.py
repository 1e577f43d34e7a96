"""Test language identification on held-out documents and two synthetic languages."""

import random
import zlib

import numpy as np

from tests.helpers import collect_by_key, collect_rows
from tests.llm.samples import create_documents_df, words
from tillhouse.llm import languages, queries
from tillhouse.llm.corpus import read

ALPHABETS = {"la": "abcdefghilmnopqrstuv", "el": "αβγδεζηθικλμνξοπρτυω"}


def generate_language_text(lang: str, seed: int, count: int) -> str:
    return " ".join(
        random.Random(seed).choices(words(lang, 100, ALPHABETS[lang]), k=count)
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = collect_by_key(read(spark, medium_dir, "documents"), "doc_id", "lang")
    rows = collect_rows(queries.document_languages(spark, medium_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    assert len(rows) == len(labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_classifies_dirty_rows_and_trains_only_on_valid_rows(spark):
    labelled_rows = [
        (n, generate_language_text(lang, n, 200), lang)
        for n, lang in enumerate([*ALPHABETS] * 9)
    ]
    training_df = create_documents_df(
        spark,
        [
            *labelled_rows,
            labelled_rows[0],
            (50, "text", None),
            (51, "123", "xx"),
            (52, None, "yy"),
        ],
    )
    dictionaries = languages.train_dictionaries(
        training_df, training_texts=5, dictionary_bytes=3200
    )
    assert (
        set(dictionaries) == set(ALPHABETS)
        and max(map(len, dictionaries.values())) <= 3200
    )

    mixed_text = f"{generate_language_text('la', 20, 500)} {generate_language_text('el', 21, 100_000)}"
    texts = [
        generate_language_text("la", 22, 40).upper(),
        mixed_text,
        "商店",
        None,
        "",
        "12 + 34 😀",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    predictions_df = languages.identify_languages(
        create_documents_df(spark, rows), dictionaries
    )
    assert predictions_df.count() == len(rows)
    assert collect_by_key(predictions_df.distinct(), "doc_id", "best_lang", "lang") == {
        **dict.fromkeys((0, None), ("la", "la")),
        1: ("el", "el"),
        2: ("el", "und"),
        **dict.fromkeys((3, 4, 5), ("und", "und")),
    }


def test_rejects_ties_and_handles_one_or_zero_languages(spark):
    documents = create_documents_df(spark, [(1, "some words")])
    dictionary = b"some words and others"

    def predict(*langs: str) -> tuple:
        return tuple(
            languages.identify_languages(
                documents, dict.fromkeys(langs, dictionary)
            ).first()
        )

    assert predict("b", "a") == (1, "a", 0.0, 0.5, "und")
    assert predict("b") == (1, "b", 1.0, 1.0, "b")
    assert predict() == (1, "und", 0.0, 0.0, "und")
