"""Queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    languages,
    licenses,
    main_text,
    mixing,
    neighbours,
    quality,
    repeats,
    similarity_join,
    token_counts,
)
from tillhouse.llm.corpus import read

SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity on four-word shingles."""
    documents = read(spark, data_dir, "documents")
    return similarity_join.link_documents(documents, shingle_words=4, min_percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the BPE tokens in each document."""
    trees = token_counts.build_trees(
        read(spark, data_dir, "documents"), token_counts.Vocabulary()
    )
    return trees.select("doc_id", "n_tokens", "n_chars")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words ``taken`` from each document, cycling source weights through 5, 2 and 1."""
    documents = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeats of at least 400 bytes and hash the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.find_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and list the matching items."""
    tables = (read(spark, data_dir, table) for table in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "contaminated",
        F.col("overlaps.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("overlaps.agreeing")).alias("agreeing_words"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    documents = read(spark, data_dir, "documents")
    scored = quality.score_documents(documents, quality_model(documents, data_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    dictionaries = languages.train_dictionaries(documents.filter(~is_held_out))
    return languages.identify_languages(documents, dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("lang") == languages.UNDETERMINED).alias("rejected"),
    )


def quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train on the labels outside the 20% holdout, with log-binned ``n_chars`` as metadata."""
    train_labels = read(documents.sparkSession, data_dir, "labels").filter(
        ~_in_fold(0, 5)
    )
    return quality.train_quality_model(
        documents, train_labels, [F.floor(F.log2("n_chars"))]
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
