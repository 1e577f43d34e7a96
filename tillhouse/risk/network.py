"""Graph-based risk analysis: accounts linked by shared orders, and chargeback exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cleaning, metrics
from tillhouse.functions.parsing import is_non_empty
from tillhouse.operators.graph import connected_components, propagate_scores
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

PARTIES = ("user", "merchant")


def linked_accounts(payments: DataFrame) -> DataFrame:
    """Group users into connected components based on shared orders.

    Each group is identified by its smallest ``user_id``; users with no shared orders are excluded.
    An order's payers are linked to the one with the smallest ID, which avoids pairwise edges.
    """
    payers_df = materialize(
        payments.filter(
            is_non_empty(F.col("user_id")) & is_non_empty(F.col("order_id"))
        )
        .select("order_id", "user_id")
        .distinct()
    )
    shared_orders_df = materialize(
        payers_df.groupBy("order_id")
        .agg(F.min("user_id").alias("b"), F.count(F.lit(1)).alias("payers"))
        .filter(F.col("payers") > 1)
    )
    edges_df = lookup(
        payers_df, shared_orders_df, ["order_id"], spread_by="user_id"
    ).dropna()
    members_df = connected_components(edges_df.select(F.col("user_id").alias("a"), "b"))
    groups_df = members_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return lookup(members_df, groups_df, ["component"], spread_by="node").select(
        F.col("node").alias("user_id"), "group_id", "group_size"
    )


def chargeback_exposure(
    payments: DataFrame, iterations: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Score users and merchants from 0 to 1 based on their own and their neighbours' chargebacks.

    A user and a merchant are neighbours if they share any payment. ``own_share`` is a party's
    chargeback rate, and ``exposure`` is its score after those rates propagate through the graph.
    """
    is_chargeback = cleaning.word(F.col("status_raw")) == cleaning.CHARGEBACK
    edges_df = materialize(
        payments.filter(
            is_non_empty(F.col("user_id")) & is_non_empty(F.col("merchant_id"))
        )
        .groupBy("user_id", "merchant_id")
        .agg(
            metrics.payments().alias("payments"),
            F.count_if(is_chargeback).alias("chargebacks"),
        )
    )
    node_dfs = [
        materialize(
            edges_df.groupBy(f"{party}_id").agg(
                F.count(F.lit(1)).alias("neighbours"),
                (F.sum("chargebacks") / F.sum("payments")).alias("own_share"),
            )
        )
        for party in PARTIES
    ]
    scored_dfs = propagate_scores(
        edges_df.select("user_id", "merchant_id"), *node_dfs, iterations, own_weight
    )
    users_df, merchants_df = (
        scored_df.select(
            F.lit(party).alias("party_type"),
            F.col(f"{party}_id").alias("party_id"),
            "neighbours",
            "own_share",
            F.col("score").alias("exposure"),
        )
        for party, scored_df in zip(PARTIES, scored_dfs)
    )
    return users_df.union(merchants_df)
