"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Document pairs are never materialized. The steps are:

1. Collapse documents with identical shingle sets into one weighted set.
2. Prune sets that have too many unique shingles to reach the similarity threshold.
3. Sort the shingles of each remaining set by ascending frequency. Collapse equivalent sets (same
   ``twin`` key), which differ only in shingles that no other set has, into one weighted node.
4. Assign each shingle to a bucket (``home``), the minimum ID of the sets that contain it, and
   replicate each node to the buckets of its prefix. Split large buckets into tiles of bounded size.
5. Join each tile with :mod:`tillhouse.llm.set_index`, returning one row per node. A link is counted
   only in the bucket of its first shared shingle, so it is counted exactly once.

Counting links requires every tile. Deduplication needs only the connected components, so it skips
tiles whose nodes are already connected and stays linear on a very large near-duplicate cluster.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.corpus import KEY_TYPE, document_key, pack_documents
from tillhouse.llm.set_index import PackedSets, find_similar_sets
from tillhouse.llm.words import hash_words
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.sources.scratch import Workspace

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A bucket with n * BLOCK_NODES nodes is split into sqrt(n) blocks.
BLOCK_NODES = 12
# Approximate maximum number of shingles per block, which bounds the memory used by a tile.
BLOCK_SHINGLES = 1_000_000
# Target size of the random subgroups that are compared first when only connectivity is needed.
PARTY_NODES = 64
# The candidate filter samples this multiple of the maximum allowed fraction of unique shingles.
SCREEN_MARGIN = 1.6


def link_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle. Two rows are linked if their shingle sets have
    a Jaccard similarity of at least ``min_percent``, and ``component_id`` is the minimum ``doc_id``
    in the connected component. Shingles are compared by 64-bit hash.

    Null texts and texts without words have no links. Every row is a separate document, so duplicate
    rows link to each other. Rows with a null ``doc_id`` are included, but ``component_id`` is null
    only if every ID in the component is null. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    return _link_components(documents, shingle_words, min_percent, _count_links).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`link_documents` component.

    All columns are preserved. Rows with the same ``doc_id`` and text are deduplicated even if the
    text has no words.
    """
    linked = _link_components(documents, shingle_words, min_percent, _find_connectivity)
    representatives = (
        linked.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    deduplicated = pack_documents(documents).dropDuplicates(["key"])
    return deduplicated.join(representatives, "key", "left_semi").select("document.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, offsets = hash_words(texts)
    counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(counts))
    padded = np.zeros(len(words) + shingle_words * len(offsets), np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = words
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]

    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = hashes[arrays.concat_ranges(starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    distinct = arrays.find_group_offsets(
        shingles, arrays.offsets_to_list_indices(offsets)
    )[:-1]
    return shingles[distinct], distinct.searchsorted(offsets)


def _link_components(
    documents: DataFrame,
    shingle_words: int,
    percent: int,
    join_fn: Callable[[DataFrame, int, Workspace], DataFrame],
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and representative key (``leader``).

    ``join_fn`` takes the bucketed nodes and returns each linked ``node`` with its ``component``
    and ``links``.
    """
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and a similarity is 1 to 100 percent"
        )
    texts = documents.select(document_key(), "text")
    with Workspace(documents.sparkSession) as work:
        signatures = work.store(_compute_signatures(texts, shingle_words, percent))
        distinct_sets = work.store(
            signatures.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("row_id").alias("set_id"), F.count(F.lit(1)).alias("copies"))
        )
        candidates = texts.dropDuplicates(["key"]).join(
            _filter_candidates(signatures, distinct_sets, percent), "key"
        )
        sets = work.store(_build_shingle_sets(candidates, shingle_words))
        ordered = work.store(_order_shingles_by_frequency(sets, percent))
        node_weights = work.store(
            ordered.groupBy("twin").agg(
                F.min("set_id").alias("node"), F.sum("copies").alias("weight")
            )
        )
        nodes = ordered.join(
            node_weights.drop("twin"), F.col("set_id") == F.col("node")
        )
        bucket = F.explode(F.array_distinct("homes")).alias("home")
        placed = nodes.select("node", "weight", "size", "shingles", "homes", bucket)

        node_links = work.store(
            node_weights.join(join_fn(placed, percent, work), "node", "left")
        )
        set_links = lookup(
            ordered.select("set_id", "twin"), node_links, ["twin"], "set_id"
        )
        digest_links = distinct_sets.join(set_links, "set_id", "left").select(
            "digest",
            F.coalesce("component", "node", "set_id").alias("component"),
            (F.coalesce("weight", "copies") - 1 + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )
        linked = work.store(digest_links.filter(F.col("n_links") > 0))
        return work.keep(_with_representatives(signatures, linked, work))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute each set's ``size``, ``digest`` and ``low`` shingles (a prefix in hash order)."""
    max_hash = min(int(SCREEN_MARGIN * (100 - percent) / 100 * 2**64), 2**64 - 1)

    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)]
        sampled = np.flatnonzero(shingles <= max_hash)
        prefixes = arrays.to_list_array(
            shingles[sampled].view(np.int64), sampled.searchsorted(offsets)
        )
        return [batch["key"], np.diff(offsets), digests, prefixes]

    schema = f"key {KEY_TYPE}, size bigint, digest binary, low array<bigint>"
    signatures = arrays.map_text_batches(texts, compute_batch_signatures, schema)
    return signatures.withColumn("row_id", F.monotonically_increasing_id())


def _meets_min_overlap(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * F.col("size")


def _filter_candidates(
    signatures: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that may have a match, pruning those with too many unique ``low`` shingles."""
    unique_counts = (
        signatures.select("row_id", F.explode("low").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row_id").alias("set_id"), F.count(F.lit(1)).alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .count()
    )
    return (
        signatures.select(F.col("row_id").alias("set_id"), "key", "size")
        .join(distinct_sets, "set_id")
        .join(unique_counts, "set_id", "left")
        .filter(_meets_min_overlap(F.col("size") - F.zeroifnull("count"), percent))
        .select("key", "set_id", "size", "copies")
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        shingle_lists = arrays.to_list_array(shingles.view(np.int64), offsets)
        return [batch["set_id"], batch["size"], batch["copies"], shingle_lists]

    schema = "set_id bigint, size bigint, copies bigint, shingles array<bigint>"
    return arrays.map_text_batches(texts, shingle_batch, schema)


def _order_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and its prefix buckets (``homes``)."""
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("set_id").alias("home"))
        .filter(F.col("holders") > 1)
    )
    ranked = (
        salted_lookup(postings, shared_shingles, ["shingle"], "set_id")
        .filter(F.col("home").isNotNull())
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "home", "shingle"))).alias(
                "ranked"
            )
        )
    )
    size = F.col("size")
    n_shared = F.array_size("ranked").cast("bigint")
    prefix_length = (n_shared - F.ceil(size * percent / 100) + 1).cast("int")
    # Collapse sets with the same shared shingles only if that overlap meets the threshold.
    discriminator = F.when(
        100 * n_shared < percent * (2 * size - n_shared), F.col("set_id")
    )
    hashes = (
        F.xxhash64(F.lit(seed), size, "ranked.shingle", discriminator)
        for seed in (0, 1)
    )
    return (
        ranked.join(sets.drop("shingles"), "set_id")
        .filter(_meets_min_overlap(n_shared, percent))
        .select(
            "set_id",
            "size",
            "copies",
            F.col("ranked.shingle").alias("shingles"),
            F.slice("ranked.home", F.lit(1), prefix_length).alias("homes"),
            F.struct(*hashes).alias("twin"),
        )
    )


def _count_links(placed: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Return each linked node's connected component and exact weighted link count."""
    tiles = _assign_tiles(placed, F.lit(False), work)
    matches = work.store(_join_tiles(tiles, percent, at_first_home=True))
    return (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_components(matches), "node")
    )


def _find_connectivity(placed: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Find the same components as :func:`_count_links` with fewer comparisons.

    A first pass over random subgroups connects most of each cluster. In a bucket with several
    subgroups, the largest component is then treated as resolved, and only the nodes outside it are
    compared with all other nodes. ``links`` is always 1 and only indicates that a link exists.
    """
    n_nodes = F.count(F.lit(1))
    n_shingles = F.sum(F.array_size("shingles"))
    n_assignments = F.when(n_nodes > PARTY_NODES, 2 * n_nodes).otherwise(n_nodes)
    n_subgroups = F.ceil(
        F.greatest(n_assignments / PARTY_NODES, n_shingles / BLOCK_SHINGLES)
    )
    split_buckets = work.store(
        placed.groupBy("home").agg(n_subgroups.alias("parties")).filter("parties > 1")
    )
    placed = lookup(placed, split_buckets, ["home"], "node")
    first_pass = _components(
        _join_tiles(_assign_random_subgroups(placed), percent, at_first_home=False)
    )

    split_nodes = work.store(
        placed.filter(F.col("parties").isNotNull())
        .join(first_pass, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = work.store(split_nodes.groupBy("home", "component").count())
    unresolved_buckets = component_sizes.groupBy("home").count().filter("count > 1")
    largest = first_per_key(component_sizes, ["home"], [F.desc("count"), "component"])
    largest = largest.join(unresolved_buckets, "home", "left_semi").select(
        "home", "component"
    )
    remaining = lookup(
        split_nodes, work.store(largest.toDF("home", "settled")), ["home"], "node"
    )
    remaining = remaining.filter(F.col("settled").isNotNull())
    tiles = _assign_tiles(remaining, F.col("component") == F.col("settled"), work)
    # Replace node IDs with component IDs so that any new links merge components.
    tiles = tiles.withColumn("node", F.col("component"))
    second_pass = _components(_join_tiles(tiles, percent, at_first_home=False))

    return (
        lookup(
            first_pass, second_pass.toDF("component", "merged"), ["component"], "node"
        )
        .select("node", F.coalesce("merged", "component").alias("component"))
        .union(second_pass.join(first_pass, "node", "left_anti"))
        .withColumn("links", F.lit(1))
    )


def _components(matches: DataFrame) -> DataFrame:
    return connected_components(matches.select("node", "root").toDF("a", "b"))


def _assign_random_subgroups(placed: DataFrame) -> DataFrame:
    """Assign each node to up to two random subgroups of its bucket so that subgroups overlap."""
    n_subgroups = F.coalesce("parties", F.lit(1))
    subgroups = (
        F.pmod(F.xxhash64(F.lit(seed), "home", "node"), n_subgroups) for seed in (0, 1)
    )
    tile = F.explode(F.array_distinct(F.array(*subgroups)))
    return _repartition_tiles(
        placed.withColumn("tile", tile).withColumn("side", F.lit(0))
    )


def _assign_tiles(placed: DataFrame, is_resolved: Column, work: Workspace) -> DataFrame:
    """Replicate each node to every ``tile`` (a pair of blocks in a bucket) that includes its block.

    Resolved nodes go in separate, trailing blocks, which are not paired with each other.
    """

    def count_blocks(condition: Column) -> Column:
        n_nodes = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.array_size("shingles")))
        return F.greatest(
            F.floor(F.sqrt(n_nodes / BLOCK_NODES)), F.ceil(n_shingles / BLOCK_SHINGLES)
        )

    large_buckets = (
        placed.groupBy("home")
        .agg(
            count_blocks(~is_resolved).alias("loose"),
            count_blocks(is_resolved).alias("firm"),
        )
        .filter("loose + firm > 1")
    )
    n_unresolved = F.coalesce("loose", F.lit(1))
    n_resolved = F.zeroifnull("firm")
    node_hash = F.xxhash64("node")
    block = F.when(is_resolved, n_unresolved + F.pmod(node_hash, "firm")).otherwise(
        F.pmod(node_hash, n_unresolved)
    )
    n_pairs = F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved)
    other_block = F.col("other")
    low = F.least(block, other_block)
    high = F.greatest(block, other_block)
    # Number the triangle of unresolved block pairs first, then the unresolved x resolved rectangle.
    triangle_rows = F.least(high, n_unresolved)
    tile = (
        F.shiftright(triangle_rows * (triangle_rows + 1), 1)
        + (high - triangle_rows) * n_unresolved
        + low
    )
    side = F.signum(block - other_block).cast("int")
    return _repartition_tiles(
        lookup(placed, work.store(large_buckets), ["home"], "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
        .withColumns({"tile": tile, "side": side})
    )


def _repartition_tiles(tiles: DataFrame) -> DataFrame:
    """Distribute each bucket's tiles round-robin, since hash partitioning would cause skew."""
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (
        (F.pmod(F.hash("home"), n_partitions) + F.col("tile")) % n_partitions
    ).cast("int")
    return tiles.withColumn("task", partition_id).repartitionById(n_partitions, "task")


def _join_tiles(tiles: DataFrame, percent: int, at_first_home: bool) -> DataFrame:
    """Run the similarity join within each tile, returning one row per tile and linked ``node``.

    ``links`` is the node's weighted link count and ``root`` is the minimum reachable node ID.
    With ``at_first_home``, a link is counted only in the bucket of its first shared shingle.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, weights, sides = (
            tile[name].to_numpy() for name in ("node", "weight", "side")
        )
        links, roots = np.zeros_like(nodes), nodes.copy()
        # Skip a two-block tile if either block is empty.
        if len(nodes) > 1 and sides.min() == -sides.max():
            shingles, offsets = arrays.flatten_lists(tile["shingles"])
            buckets, bucket_offsets = arrays.flatten_lists(tile["homes"])
            is_current_bucket = buckets == tile["home"][0].as_py()
            tokens = np.unique(shingles, return_inverse=True)[1]
            sets = PackedSets(
                tokens,
                offsets,
                np.diff(offsets),
                tile["size"].to_numpy(),
                sides.clip(0),
            )
            for index, matches, first_shared_pos in find_similar_sets(sets, percent):
                if at_first_home:
                    matches = matches[
                        is_current_bucket[bucket_offsets[index] + first_shared_pos]
                    ]
                links[index] = weights[matches].sum()
                linked_roots = np.append(roots[matches], roots[index])
                if linked_roots.min() < linked_roots.max():
                    roots[np.isin(roots, linked_roots)] = linked_roots.min()
        return pa.table({"node": nodes, "links": links, "root": roots}).filter(
            links > 0
        )

    tile_key = "task", "home", "tile"
    members = tiles.select(
        *tile_key, "side", "node", "weight", "size", "shingles", "homes"
    )
    return members.groupBy(*tile_key).applyInArrow(
        join_tile, "node bigint, links bigint, root bigint"
    )


def _with_representatives(
    signatures: DataFrame, linked: DataFrame, work: Workspace
) -> DataFrame:
    members = lookup(signatures.drop("low"), linked, ["digest"], "row_id")
    nulls_last_key = F.struct(F.col("key.doc_id").isNull(), "key")
    representatives = (
        members.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min(nulls_last_key)["key"].alias("leader"))
    )
    return lookup(members, work.store(representatives), ["component"], "row_id").select(
        "key",
        F.col("size").alias("n_shingles"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("leader", "key").alias("leader"),
    )
