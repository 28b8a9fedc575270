"""Risk by association: proximity of customers and merchants to shell merchants and to the onset of fraud."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.analyses.velocity import get_customer_events
from riskloom.functions.clock import DAY
from riskloom.functions.exact import percent
from riskloom.functions.measures import (
    customer_count,
    false_if_null,
    is_flagged,
    all_not_null,
)
from riskloom.networks.links import OPPOSITE_SIDE, member_columns, payment_links
from riskloom.operators.graph import Adjacency
from riskloom.operators.joins import look_up
from riskloom.operators.rows import union_by_name
from riskloom.sources.storage import Workspace, materialize_temp
from riskloom.sources.warehouse import Source, Warehouse


def risk_propagation(
    spark: SparkSession, source: Source, *, rounds: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from shell merchants across the payment graph using personalised PageRank.

    Ranks customers and merchants by association. In each round, every node distributes its risk in proportion to its
    payments, and a ``1 - damping`` fraction teleports back to the shell merchants. The risk scores sum to 1.

    The implementation pushes residual risk from the shell merchants to alternating sides of the graph, retaining a
    ``1 - damping`` fraction at each step. Each round therefore sends one value along the edges, in one direction.
    Only keys and risk scores are shuffled, and only for nodes that the residual has reached.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    warehouse = Warehouse(spark, source)
    with Workspace(spark) as workspace:
        edges = workspace.keep(payment_links(warehouse.transactions))
        incoming_risk = (damping * expr("sum(risk / strength * payments)")).alias(
            "risk"
        )
        with Adjacency(edges, "merchant_key") as from_merchants, Adjacency(
            edges, "customer_key"
        ) as from_customers:
            adjacencies = {"merchant": from_merchants, "customer": from_customers}
            for adjacency in adjacencies.values():
                adjacency.attach(F.sum("payments").alias("strength"))
            shells = workspace.keep(
                from_merchants.sources().join(
                    warehouse.shell_merchants, "merchant_key", "semi"
                )
            )
            retained_risk = [
                adjacencies[side]
                .sources()
                .select(*member_columns(side), lit(0.0).alias("risk"))
                for side in OPPOSITE_SIDE
            ]

            side, residual = "merchant", shells.withColumn(
                "risk", lit(1 / max(shells.count(), 1))
            )
            for _ in range(rounds):
                retained_risk.append(
                    residual.select(
                        *member_columns(side),
                        ((1 - damping) * col("risk")).alias("risk"),
                    )
                )
                messages, side = adjacencies[side].send(residual), OPPOSITE_SIDE[side]
                residual = workspace.keep(
                    messages.groupBy(f"{side}_key").agg(incoming_risk)
                )
            contributions = union_by_name(
                [*retained_risk, residual.select(*member_columns(side), "risk")]
            )
            return workspace.hand_over(
                contributions.groupBy("member_type", "member_key").agg(
                    F.sum("risk").alias("risk")
                )
            )


def shell_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Find each reachable customer's nearest shell merchant and its distance in hops over flagged payments.

    Runs a multi-source breadth-first search from all shell merchants. A frontier's neighbours are either new or in
    the previous frontier, so no full visited set is needed. No task holds all edges or an entire frontier.

    The previous frontier is excluded in the aggregation that computes the next one. Spark would push an anti-join
    down to the edges, which would shuffle and sort all of them in every iteration.
    """
    warehouse = Warehouse(spark, source)
    with Workspace(spark) as workspace:
        edges = workspace.keep(
            payment_links(warehouse.transactions.filter(is_flagged())).drop("payments")
        )
        frontier = warehouse.shell_merchants.selectExpr(
            "merchant_key", "merchant_key AS nearest_shell_key"
        )
        side, prev_frontier, distances = "merchant", edges.limit(0), []
        nearest_shell = F.min("nearest_shell_key").alias("nearest_shell_key")
        with Adjacency(edges, "merchant_key") as from_merchants, Adjacency(
            edges, "customer_key"
        ) as from_customers:
            adjacencies = {"merchant": from_merchants, "customer": from_customers}
            for hops in count(1):
                messages, side = adjacencies[side].send(frontier), OPPOSITE_SIDE[side]
                visited = prev_frontier.selectExpr(f"{side}_key", "true AS visited")
                candidates = (
                    union_by_name([messages, visited])
                    .groupBy(f"{side}_key")
                    .agg(nearest_shell, expr("any(visited) AS visited"))
                )
                prev_frontier, frontier = frontier, workspace.keep(
                    candidates.filter("visited IS NULL").drop("visited")
                )
                if side == "customer":
                    distances.append(
                        frontier.select(
                            "customer_key", lit(hops).alias("hops"), "nearest_shell_key"
                        )
                    )
                    if frontier.isEmpty():
                        return workspace.hand_over(union_by_name(distances))


def compromise_points(
    spark: SparkSession,
    source: Source,
    *,
    lookback_days: int = 30,
    min_victims: int = 2,
) -> DataFrame:
    """Find likely points of compromise: merchants that many victims used shortly before their first fraud of a type.

    Only unflagged payments count as visits. Large chains have many victims simply because of their size, so
    ``victim_pct`` normalises the victim count by all customers who ever visited the merchant.
    """
    events = get_customer_events(
        Warehouse(spark, source).transactions,
        "merchant_key",
        "is_flagged",
        "fraud_type",
    )
    first_fraud_times = (
        events.filter(is_flagged() & all_not_null("fraud_type"))
        .groupBy("customer_key", "fraud_type")
        .agg(F.min("micros").alias("onset"))
    )
    visits = events.filter(
        all_not_null("merchant_key") & ~false_if_null(is_flagged())
    ).drop("is_flagged", "fraud_type")
    suspect_merchants = materialize_temp(
        look_up(visits, how="inner", customer_key=first_fraud_times)
        .filter(expr("onset - micros").between(1, lookback_days * DAY))
        .groupBy("fraud_type", "merchant_key")
        .agg(customer_count().alias("victims"))
        .filter(col("victims") >= min_victims)
    )
    visitor_counts = (
        look_up(
            visits.drop("micros"),
            how="left_semi",
            merchant_key=suspect_merchants.select("merchant_key"),
        )
        .groupBy("merchant_key")
        .agg(customer_count().alias("visitors"))
    )
    return suspect_merchants.join(visitor_counts, "merchant_key").select(
        "fraud_type",
        "merchant_key",
        "victims",
        "visitors",
        percent("victims", "visitors").alias("victim_pct"),
    )
