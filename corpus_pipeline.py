"""Build a training mix from raw documents: filter, deduplicate twice, decontaminate and mix.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output, and
texts are never truncated.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import (
    decontamination,
    mixing,
    quality,
    queries,
    repeats,
    similarity_join,
)
from tillhouse.llm.corpus import read
from tillhouse.llm.stages import run_stages, stage_report
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize

# Duplicate passages of at least MIN_DUPLICATE_WORDS words are removed. All text is searched for
# duplicates of MIN_DUPLICATE_BYTES bytes. Where that many words fit into fewer bytes, the search
# also covers duplicates as short as 2 * MIN_DUPLICATE_WORDS - 1 bytes.
MIN_DUPLICATE_WORDS = 50
MIN_DUPLICATE_BYTES = 240


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no
    labels, all documents are kept.
    """
    return quality.drop_low_quality(docs, queries.quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per cluster linked by 80% Jaccard similarity on 5-word shingles.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    return similarity_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of duplicate passages of at least 50 words or 400 bytes.

    Passages are detected regardless of word length. Adjacent matches merge into one passage.

    Documents with no remaining text, such as long duplicate rows, are dropped. Texts that were
    already null or empty are kept.
    """
    return repeats.remove_repeats(docs, MIN_DUPLICATE_BYTES, MIN_DUPLICATE_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap the benchmark.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 5, 2 and 1.

    ``copy`` numbers the copies of a document. Null and empty texts are dropped, a null source
    sorts last, and duplicate rows get the same result.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Store every stage and show what each has kept. Repeat the command to finish a stopped run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus's tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    stage_report(spark, run_stages(spark, STAGES, args.data, args.output)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
