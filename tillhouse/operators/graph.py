"""Graph algorithms implemented as joins and aggregations over an edge table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import ROWS_PER_SALT, lookup
from tillhouse.sources.scratch import Workspace, materialize

# Checkpoint scores at this interval so that losing an executor never restarts the propagation.
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint ``a`` or ``b``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its
    lowest-ranked neighbour, repeatedly, until no edges remain. Iterations alternate between ranking
    by id, which collapses a star centred on its minimum node in one pass, and by a fresh hash,
    which removes a constant fraction of any graph's nodes. Even a chain therefore converges in
    O(log n) iterations. Each component is labelled with the id of an arbitrary member.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(_simple_edges(edges, "a", "b"))
        contractions = []
        while not edges.isEmpty():
            contractions.append(
                workspace.store(_min_neighbours(edges, len(contractions)))
            )
            relabelled = edges
            for endpoint, other in ("ab", "ba"):
                leaders = contractions[-1].toDF(endpoint, f"leader_{endpoint}")
                relabelled = lookup(
                    relabelled, leaders, [endpoint], spread_by=other, sample_from=edges
                )
            edges = workspace.store(_simple_edges(relabelled, "leader_a", "leader_b"))

        labels = (contractions.pop() if contractions else edges).toDF(
            "node", "component"
        )
        for depth, contraction in enumerate(reversed(contractions)):
            leader_labels = (workspace.store(labels) if depth else labels).toDF(
                "leader", "component"
            )
            labelled = lookup(contraction, leader_labels, ["leader"], spread_by="node")
            labels = labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return workspace.keep(labels)


def _simple_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = edges.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return endpoints.filter(F.col("a") != F.col("b")).distinct()


def _min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_key("a"), rank_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def propagate_scores(
    edges: DataFrame,
    left: DataFrame,
    right: DataFrame,
    iterations: int,
    prior_weight: float,
) -> tuple[DataFrame, DataFrame]:
    """Propagate scores over a bipartite graph and return both sides with their final ``score``.

    Each side is a materialized table of its id, an initial score ``own_share`` and its degree
    ``neighbours``; ``edges`` holds the distinct id pairs. Each iteration sets a node's score to
    ``prior_weight * own_share + (1 - prior_weight) * mean(neighbour scores)``.

    Each side's scores depend only on the other side's, so passing two iterations' scores back and
    forth together takes one edge join per iteration instead of two. Edges of high-degree nodes are
    salted according to their known degree, and the shuffled edges are reused between checkpoints.
    """
    sides = (left, right)
    id_cols = [side.columns[0] for side in sides]
    num_salts = F.ceil(F.col("neighbours") / ROWS_PER_SALT)

    salted = edges
    for side, id_col, other_id_col in zip(sides, id_cols, reversed(id_cols)):
        hot_nodes = materialize(
            side.filter(num_salts > 1).select(id_col, num_salts.alias("salts"))
        )
        salt = F.pmod(F.xxhash64(other_id_col), F.coalesce("salts", F.lit(1)))
        salted = lookup(salted, hot_nodes, [id_col], other_id_col, sample_from=edges)
        salted = salted.withColumn(f"{id_col}_salt", salt).drop("salts")

    def blend_with_prior(name: str) -> Column:
        prior = F.col("own_share")
        return F.coalesce(
            prior_weight * prior + (1 - prior_weight) * F.col(name), prior
        ).alias(name)

    def propagate(scores: DataFrame, src_side: int) -> DataFrame:
        src_col = id_cols[src_side]
        dst_col = id_cols[1 - src_side]
        salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(f"{src_col}_salt")
        replicated = scores.select(src_col, salt, "previous", "score")
        means = (
            salted.join(replicated, [src_col, f"{src_col}_salt"])
            .groupBy(dst_col)
            .agg(F.avg("previous").alias("previous"), F.avg("score").alias("score"))
        )
        side = sides[1 - src_side]
        return side.join(means, dst_col).select(
            *side.columns, blend_with_prior("previous"), blend_with_prior("score")
        )

    scores = left.withColumns(
        {"previous": F.lit(None).cast("double"), "score": F.col("own_share")}
    )
    for iteration in range(iterations):
        scores = propagate(scores, iteration % 2)
        if (iterations - iteration - 1) % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    final_scores = scores.drop("previous")
    other_scores = (
        propagate(scores, iterations % 2)
        .drop("score")
        .withColumnRenamed("previous", "score")
    )
    return (
        (other_scores, final_scores) if iterations % 2 else (final_scores, other_scores)
    )
