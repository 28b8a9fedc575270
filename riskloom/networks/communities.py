"""Community detection on the graph of flagged payments, without using shell merchant labels.

Connected components are too coarse, because a few chain merchants connect nearly all nodes. Instead, label
propagation assigns each node to the community where its payments most exceed the count expected for that community's
size (Barber and Clark, Physical Review E 80, 2009). Between iterations, communities merge with their best neighbours
(after Liu and Murata, Physica A 389, 2010). Customers and merchants are updated alternately, so no step lowers the
graph's bipartite modularity.

Node tables grow with the graph. Unless tiny, they are joined on the executors, both inside and outside the loop.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from riskloom.functions.exact import cents_to_dollars, zero_if_null, percent
from riskloom.functions.measures import is_flagged, all_not_null, total_cents
from riskloom.networks.links import member_columns, payment_links
from riskloom.operators.graph import Adjacency
from riskloom.operators.joins import look_up_in_loop
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import HotKeys
from riskloom.sources.storage import Workspace
from riskloom.sources.warehouse import Source, Warehouse

# Modularity changes below this threshold are floating-point noise.
GAIN_EPSILON = 1e-12


def _choose_communities(
    adjacency: Adjacency, neighbours: DataFrame, hot_keys: HotKeys, total_payments: int
) -> DataFrame:
    """Assign each node on one side of the graph the best ``community`` among those of its ``neighbours``.

    Returns one row per node and ``candidate`` community, with the ``payments`` between them. The best candidate has
    the largest ``surplus`` (observed minus expected payments), with ties broken by smallest ID. ``surplus`` is null
    on all other rows. A node's edges are aggregated in a single shuffle unless the node is in ``hot_keys``.
    """
    sizes = neighbours.groupBy("community").agg(F.sum("strength").alias("size"))
    neighbour_labels = look_up_in_loop(
        neighbours.drop("strength", "surplus"), community=sizes
    )
    key = hot_keys.key
    best_candidate = F.min(struct((-col("surplus")).alias("shortfall"), "candidate"))

    def score_candidates(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(
                key,
                col(f"{key}_strength").alias("strength"),
                col("community").alias("candidate"),
                "size",
            )
            .agg(F.sum("payments").alias("payments"))
            .withColumn(
                "surplus",
                col("payments") - col("strength") * (col("size") / total_payments),
            )
        )

    def choose_with_window(messages: DataFrame) -> DataFrame:
        return score_candidates(messages.repartition(key)).withColumn(
            "best", best_candidate.over(Window.partitionBy(key))
        )

    def choose_with_broadcast(messages: DataFrame) -> DataFrame:
        return score_candidates(messages).join(
            broadcast(
                score_candidates(messages)
                .groupBy(key)
                .agg(best_candidate.alias("best"))
            ),
            key,
        )

    scored = hot_keys.route(
        adjacency.send(neighbour_labels).filter(all_not_null(key)),
        ordinary=choose_with_window,
        hot=choose_with_broadcast,
    )
    choice_exprs = [
        "best.candidate AS community",
        "if(candidate = best.candidate, surplus, NULL) AS surplus",
    ]
    return scored.selectExpr(key, "strength", "candidate", "payments", *choice_exprs)


def _get_assignments(choices: DataFrame) -> DataFrame:
    """Return one row per node with its assigned community, from the output of :func:`_choose_communities`."""
    return choices.filter("candidate = community").drop("candidate", "payments")


def _with_link_communities(
    edges: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the customer's community (``payer``) and the merchant's community (``payee``) to each edge."""
    return look_up_in_loop(
        edges,
        customer_key=customers.selectExpr("customer_key", "community AS payer"),
        merchant_key=merchants.selectExpr("merchant_key", "community AS payee"),
    )


def _find_community_merges(
    community_edges: DataFrame, total_payments: int, workspace: Workspace
) -> DataFrame:
    """Return ``community, merged_into`` for merges that still increase modularity when applied simultaneously.

    Each community proposes a merge with its best neighbour, and becomes a merge target if an incoming proposal
    outranks its own. A target accepts its best proposal, plus any other whose surplus exceeds the worst-case penalty
    of having no edges to the other communities proposing to that target.
    """
    bidirectional_edges = union_by_name(
        [
            community_edges.selectExpr(
                "payer AS community",
                "payee AS partner",
                "payments AS paid",
                "0 AS received",
            ),
            community_edges.selectExpr(
                "payee AS community",
                "payer AS partner",
                "0 AS paid",
                "payments AS received",
            ),
        ]
    )
    sizes = bidirectional_edges.groupBy("community").agg(
        expr("double(sum(paid)) AS paid"), expr("double(sum(received)) AS received")
    )
    sizes = workspace.keep(sizes)
    external_edges = bidirectional_edges.filter("community != partner")
    pairs = look_up_in_loop(
        external_edges.groupBy("community", "partner").agg(
            expr("sum(paid + received) AS ties")
        ),
        community=sizes,
        partner=sizes.toDF("partner", "partner_paid", "partner_received"),
    )
    surplus = (
        col("ties")
        - expr("paid * partner_received + partner_paid * received") / total_payments
    )
    # Break ties by hash, so that a chain of equal surpluses merges along its whole length rather than at one end.
    proposal = struct(
        surplus.alias("surplus"),
        xxhash64("community", "partner").alias("lot"),
        "partner",
    )
    proposals = (
        pairs.groupBy("community", "paid", "received")
        .agg(F.max(proposal).alias("offer"))
        .filter("offer.surplus > 0")
    )
    proposals = workspace.keep(proposals.withColumn("partner", col("offer.partner")))

    endpoint_proposals = proposals.selectExpr(
        "explode(array(community, partner)) AS community", "offer"
    )
    targets = (
        endpoint_proposals.groupBy("community")
        .agg(F.max("offer").alias("offer"))
        .filter("offer.partner = community")
    )
    targets = workspace.keep(targets.select("community"))
    proposals_to_targets = look_up_in_loop(
        proposals, "left_semi", partner=targets.toDF("partner")
    )
    candidates = workspace.keep(
        look_up_in_loop(proposals_to_targets, "left_anti", community=targets)
    )
    target_stats = candidates.groupBy("partner").agg(
        F.max("offer").alias("best"),
        F.sum("paid").alias("all_paid"),
        F.sum("received").alias("all_received"),
    )
    max_penalty = (
        expr("paid * (all_received - received) + received * (all_paid - paid)")
        / total_payments
    )
    accepted = look_up_in_loop(candidates, partner=target_stats).filter(
        expr("offer = best") | (col("offer.surplus") > max_penalty)
    )
    return accepted.selectExpr("community", "partner AS merged_into")


def _summarize_communities(
    edges: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    members = union_by_name(
        df.select(
            *member_columns(side), col("community").alias("community_id"), "strength"
        )
        for side, df in {"customer": customers, "merchant": merchants}.items()
    )
    internal_edges = _with_link_communities(edges, customers, merchants).filter(
        "payer = payee"
    )
    internal_payments = zero_if_null(F.sum("payments"))
    totals = (
        union_by_name(
            [
                members,
                internal_edges.selectExpr("payer AS community_id", "payments", "cents"),
            ]
        )
        .groupBy("community_id")
        .agg(
            expr("count_if(member_type = 'customer') AS community_customers"),
            expr("count_if(member_type = 'merchant') AS community_merchants"),
            internal_payments.alias("community_payments"),
            cents_to_dollars(zero_if_null(F.sum("cents"))).alias("community_volume"),
            percent(internal_payments, F.sum("strength") - internal_payments).alias(
                "cohesion_pct"
            ),
        )
    )
    enriched = look_up_in_loop(members, community_id=totals)
    return enriched.select(
        "member_type",
        "member_key",
        col("strength").alias("flagged_payments"),
        *totals.columns,
    )


def fraud_communities(
    spark: SparkSession, source: Source, *, min_gain: float = GAIN_EPSILON
) -> DataFrame:
    """Detect dense communities of customers and merchants in flagged payments, which suggest coordinated attacks.

    Iterates until no reassignment or merge increases modularity, which is at most 1; a ``min_gain`` above 0 trades
    modularity for run time. Returns one row per member. ``community_payments`` and ``community_volume`` cover flagged
    payments within its community, and ``cohesion_pct`` is their share of all flagged payments involving the community.
    """
    flagged = Warehouse(spark, source).transactions.filter(is_flagged())
    with Workspace(spark) as workspace:
        edges = workspace.keep(payment_links(flagged, total_cents().alias("cents")))
        total_payments = edges.agg(F.sum("payments")).first()[0] or 1
        strengths = {
            key: edges.groupBy(key).agg(F.sum("payments").alias(f"{key}_strength"))
            for key in ("customer_key", "merchant_key")
        }
        weighted_edges = workspace.keep(
            look_up_in_loop(edges.drop("cents"), **strengths)
        )
        merchants = strengths["merchant_key"].selectExpr(
            "merchant_key",
            "merchant_key_strength AS strength",
            "merchant_key AS community",
        )
        modularity, prev_assignments = -1.0, None
        with Adjacency(weighted_edges, "merchant_key") as to_customers, Adjacency(
            weighted_edges, "customer_key"
        ) as to_merchants:
            while True:
                choices = _choose_communities(
                    to_customers, merchants, to_merchants.hubs, total_payments
                )
                customers = workspace.keep(_get_assignments(choices))
                choices = workspace.keep(
                    _choose_communities(
                        to_merchants, customers, to_customers.hubs, total_payments
                    )
                )
                merchants = _get_assignments(choices)
                prev_modularity, modularity = (
                    modularity,
                    (merchants.agg(F.sum("surplus")).first()[0] or 0) / total_payments,
                )
                if prev_assignments and modularity - prev_modularity <= min_gain:
                    return workspace.hand_over(
                        _summarize_communities(edges, *prev_assignments)
                    )

                prev_assignments = customers, merchants
                community_edges = choices.groupBy(
                    col("candidate").alias("payer"), col("community").alias("payee")
                )
                community_edges = workspace.keep(
                    community_edges.agg(F.sum("payments").alias("payments"))
                )
                merges = _find_community_merges(
                    community_edges, total_payments, workspace
                )
                merchants = workspace.keep(
                    look_up_in_loop(
                        merchants, community=workspace.keep(merges)
                    ).selectExpr(
                        "merchant_key",
                        "strength",
                        "coalesce(merged_into, community) AS community",
                    )
                )
