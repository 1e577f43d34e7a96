"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

All documents in a source have the same expected number of copies, which is usually fractional.
Pairs of documents randomly transfer their fractional parts, weighted by word count, until one of
them reaches 0 or 1 (Deville and Tillé, 1998). This preserves each document's expected value and the
source's total. Each node of the reduction tree leaves at most one document unrounded, which is
passed up to the parent node.
"""

import random
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import document_key
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import count_before, sum_before, with_running
from tillhouse.sources.scratch import Workspace, materialize

MAX_REPEATS = 3
# Approximate number of documents or child nodes per node of the reduction tree.
FAN_IN = 256


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` by cycling ``pattern``, in code point order, nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("is_null"), "source"
    ).distinct()
    ranked = with_running(
        materialize(sources), {"rank": count_before()}, ["is_null", "source"]
    )
    pattern_index = (F.col("rank") % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are in words. The budget is ``budget_fraction`` of all words, split across sources by
    ``weight``. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources by weight. A source's sampled size differs from its target by
    at most half a document. The result depends only on the rows and the seed, not on row order or
    partitioning.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and if a source has several weights the largest is used. Null or wordless text gets no copies.
    Duplicate rows are all counted and get the same number of copies. A null ``doc_id`` is treated as
    a regular ID, other columns are ignored, and empty input yields empty output.
    """
    plan = _build_mix_plan(documents, weights, budget_fraction, max_repeats, seed)
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "key.doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document as planned by :func:`plan_mix`, with a 1-based ``copy`` column.

    An existing ``copy`` column is overwritten, and all other columns are passed through.
    """
    plan = _build_mix_plan(
        documents, weights, budget_fraction, max_repeats, seed
    ).filter(F.col("copies") > 0)
    keyed_docs = documents.select(
        document_key(), _group(), F.struct("*").alias("document")
    )
    return (
        keyed_docs.join(plan, ["key", "group"])
        .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select(F.col("document").withField("copy", F.col("copy")).alias("document"))
        .select("document.*")
    )


def pivot(
    probs: list[float], weights: Sequence[float], rng: random.Random
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving expectations and weighted sum."""
    probs, pending = list(probs), None
    for current in (index for index, prob in enumerate(probs) if 0 < prob < 1):
        if pending is not None:
            mass = {
                index: probs[index] * weights[index] for index in (pending, current)
            }
            deficit = {index: weights[index] - mass[index] for index in mass}
            to_pending = min(deficit[pending], mass[current])
            to_current = min(deficit[current], mass[pending])
            pending_receives = rng.random() * (to_pending + to_current) < to_current
            receiver, donor = (
                (pending, current) if pending_receives else (current, pending)
            )
            if deficit[receiver] <= mass[donor]:
                probs[receiver], probs[donor] = (
                    1.0,
                    (mass[donor] - deficit[receiver]) / weights[donor],
                )
                current = donor
            else:
                probs[donor], probs[receiver] = (
                    0.0,
                    (mass[receiver] + mass[donor]) / weights[receiver],
                )
                current = receiver
        pending = current if 0 < probs[current] < 1 else None
    return probs


def _group() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source").alias("group")


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    with Workspace(documents.sparkSession) as work:
        doc_sizes = work.store(
            documents.select(document_key(), _group(), word_count.alias("size"))
            .groupBy("key", "group", "size")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("mass"))
        )
        sources = work.store(
            _compute_source_targets(
                doc_sizes, weights, budget_fraction, max_repeats, work
            )
        )
        expected_copies = F.when(
            F.col("mass") > 0, F.try_divide("target", "source_size")
        ).otherwise(0.0)
        seeded_hash = F.xxhash64(F.lit(seed), "key", "group")
        pending = lookup(doc_sizes, sources, ["group"], "key").withColumns(
            {
                "copies": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
                "draw": seeded_hash,
                "node": F.pmod(seeded_hash, "leaves"),
            }
        )

        rounded_levels = []
        is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
        (max_leaves,) = sources.agg(F.max("leaves")).first()
        while FAN_IN ** len(rounded_levels) < (max_leaves or 1):
            level_df = work.store(_pivot_nodes(pending, len(rounded_levels)))
            rounded_levels.append(level_df.filter(~is_fractional))
            pending = level_df.filter(is_fractional).withColumn(
                "node", F.floor(F.col("node") / FAN_IN)
            )
        rounded = reduce(
            DataFrame.union, rounded_levels, _pivot_nodes(pending, len(rounded_levels))
        )
        copies = (F.col("copies") + F.round("chance")).cast("int").alias("copies")
        columns = "key", "group", "rows", "size", "source_size", "target"
        return work.keep(rounded.select(*columns, copies))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_repeats: int,
    work: Workspace,
) -> DataFrame:
    """Compute each source's ``target`` size and the number of ``leaves`` in its reduction tree.

    Uses water-filling: sources saturate in order of cap divided by weight. For each prefix of that
    order, assume it is saturated and split the remaining budget across the other sources. The final
    words per unit of weight is the maximum over all such splits.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    valid_weights = weights.select(_group(), weight.cast("double")).filter(
        weight.between(0, 1e300)
    )
    sources = work.store(
        doc_sizes.groupBy("group")
        .agg(
            F.sum("mass").alias("source_size"),
            F.ceil(F.count("key") / FAN_IN).alias("leaves"),
        )
        .join(
            valid_weights.groupBy("group").agg(F.max(weight).alias("weight")),
            "group",
            "left",
        )
        .withColumn("full_at", F.try_divide(cap, weight))
    )
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    prefix_sums = {"filled": sum_before(cap), "spent": sum_before(weight)}
    splits = with_running(sources.filter(weight > 0), prefix_sums, ["full_at", "group"])
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("spent"), weight)
    (words_per_weight,) = splits.agg(
        F.max(
            (budget_fraction * (total_words or 0) - F.col("filled")) / remaining_weight
        )
    ).first()
    target = F.least(cap, (words_per_weight or 0.0) * F.zeroifnull(weight))
    return sources.select("group", "source_size", "leaves", target.alias("target"))


def _pivot_nodes(df: DataFrame, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Process long documents first, so that many pivot steps remain to round them.
        node = node.sort_by([("mass", "descending"), ("draw", "ascending")])
        rng = random.Random(f"{level}/{node['draw'][0]}")
        probs = pivot(node["chance"].to_pylist(), node["mass"].to_pylist(), rng)
        return node.set_column(node.schema.get_field_index("chance"), "chance", [probs])

    return df.groupBy("group", "node").applyInArrow(round_node, df.schema)
