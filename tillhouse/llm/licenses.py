"""Detect document licenses by matching hashes of normalized text, using only Spark built-ins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.license_texts import RIGHTS_RESERVED, TERMS, iter_known_texts
from tillhouse.operators.joins import lookup
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.scratch import materialize

# Maps equivalent spellings in license text to a canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line by its symbol, year or placeholder, stopping where license terms begin.
_COPYRIGHT_LINE_PATTERN = (
    r"\n[^\p{L}\p{N}\n(©]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+\d{4})"
    r"[^\n]*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|\n|\z)"
)


def scan_licenses(
    documents_df: DataFrame, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Return sorted ``licenses``, their strictest ``terms`` and ``is_license_text`` per ``doc_id``.

    The full text, each paragraph and each line are looked up, so a notice below an article is also
    detected. Matching is exact after normalization: a license with one word changed won't match.
    ``catalog_df`` has ``license``, ``terms`` and ``text`` columns and defaults to the built-in
    catalog. Many licenses start with "All rights reserved", so it is reported only when nothing
    else matches.

    Unmatched documents, including those with null or empty text, get no licenses and null terms.
    Rows with the same ``doc_id``, including null, are aggregated into one. Text shared by two
    licenses matches both. Texts are never truncated and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    catalog_df = (
        load_builtin_catalog(documents_df.sparkSession)
        if catalog_df is None
        else catalog_df
    )
    lookup_df = catalog_df.select(
        "license", "terms", _remove_newlines(normalize_lines("text")).alias("unit")
    )
    lookup_df = (
        lookup_df.filter(F.col("unit") != "")
        .select(_hash_unit(), "license", "terms")
        .distinct()
    )

    # Explode a single-element array so Spark normalizes the text once for all three unit types.
    lines = F.col("lines")
    units_df = (
        documents_df.select(
            "doc_id", F.explode(F.array(normalize_lines("text"))).alias("lines")
        )
        .select(
            "doc_id",
            F.posexplode(
                F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
            ).alias("number", "unit"),
        )
        .select(
            "doc_id",
            (F.col("number") == 0).alias("is_whole"),
            _remove_newlines("unit").alias("unit"),
        )
        .select("doc_id", "is_whole", _hash_unit())
    )
    is_matched = F.col("license").isNotNull()
    is_grant = F.col("license") != RIGHTS_RESERVED
    matches = F.sort_array(F.collect_set("license"))
    strictness = F.struct(
        is_grant, F.array_position(F.lit(list(TERMS)), F.col("terms")), "terms"
    )
    reported_licenses = F.when(
        F.bool_or(is_grant), F.array_remove(matches, RIGHTS_RESERVED)
    ).otherwise(matches)
    return (
        lookup(units_df, materialize(lookup_df), ["digest"], "doc_id")
        .filter(is_matched | F.col("is_whole"))
        .groupBy("doc_id")
        .agg(
            reported_licenses.alias("licenses"),
            F.max(strictness)["terms"].alias("terms"),
            F.bool_or(is_matched & F.col("is_whole")).alias("is_license_text"),
        )
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog of common short licenses, standard headers and one-line notices."""
    return constant_rows(
        spark, iter_known_texts(), "license string, terms string, text string"
    )


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the union of the built-in catalog and the license files under ``catalog_dir``.

    Each file holds one full text, e.g. ``copyleft/GPL-3.0.txt``. The file name without ``.txt``
    becomes ``license`` and the parent directory name becomes ``terms``. Empty files have no effect.
    """
    files_df = spark.read.text(catalog_dir, wholetext=True, recursiveFileLookup=True)
    path_parts = F.split("_metadata.file_path", "/")
    license_name = F.regexp_replace(F.element_at(path_parts, -1), r"\.txt$", "")
    return load_builtin_catalog(spark).union(
        files_df.select(license_name, F.element_at(path_parts, -2), "value")
    )


def normalize_lines(column: str) -> Column:
    """Normalize case and spelling, drop copyright lines and keep only alphanumerics and newlines."""
    text = F.concat(F.lit("\n"), F.lower(F.coalesce(column, F.lit(""))))
    text = F.regexp_replace(text, _COPYRIGHT_LINE_PATTERN, "\n")
    text = F.replace(F.replace(text, F.lit("&"), F.lit("and")), F.lit(" "))
    text = F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _remove_newlines(lines: Column | str) -> Column:
    return F.replace(lines, F.lit("\n"))


def _hash_unit() -> Column:
    return F.sha2("unit", 256).alias("digest")
