"""Connected groups: fraud rings around shell merchants, and customers who share contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from riskloom import policy
from riskloom.functions.exact import cents_to_dollars, zero_if_null, percent
from riskloom.functions.measures import (
    false_if_null,
    all_not_null,
    row_count,
    total_cents,
)
from riskloom.functions.text import extract_digits, normalize_text
from riskloom.networks.links import member_columns, payment_links
from riskloom.operators.graph import group_by_shared_link
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts
from riskloom.session import fixed_partitions
from riskloom.sources.storage import Workspace, materialize_temp
from riskloom.sources.warehouse import Source, Warehouse

# Merchants per side of a tile, which limits each tile to about 100,000 merchant pairs.
TILE_SIZE = 300


def _shell_payments(warehouse: Warehouse, *columns: str) -> DataFrame:
    payments = warehouse.transactions.select("customer_key", "merchant_key", *columns)
    return look_up(payments, how="left_semi", merchant_key=warehouse.shell_merchants)


def fraud_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Group shell merchants and their customers into rings (connected components), labelled by smallest merchant key.

    Any payment to a shell merchant creates an edge, flagged or not. Each ring is one case for an investigator, and
    every member's row includes the ring's size and volume.
    """
    with Workspace(spark) as workspace:
        payments = _shell_payments(Warehouse(spark, source), "amount_usd")
        edges = workspace.keep(
            payment_links(payments, total_cents().alias("cents")).drop("payments")
        )
        rings = group_by_shared_link(edges, "merchant_key", "customer_key", workspace)
        rings = workspace.keep(rings.withColumnRenamed("component", "ring_id"))
        ring_edges = look_up(edges, merchant_key=rings)
        customers = ring_edges.groupBy("customer_key", "ring_id").agg(
            F.sum("cents").alias("cents")
        )
        members = workspace.hand_over(
            customers.select(
                *member_columns("customer"), "ring_id", "cents"
            ).unionByName(
                rings.select(*member_columns("merchant"), "ring_id"),
                allowMissingColumns=True,
            )
        )
    totals = members.groupBy("ring_id").agg(
        expr("count_if(member_type = 'customer') AS ring_customers"),
        expr("count_if(member_type = 'merchant') AS ring_merchants"),
        cents_to_dollars(zero_if_null(F.sum("cents"))).alias("ring_volume"),
    )
    return look_up(members.drop("cents"), ring_id=totals).select(
        "member_type", "member_key", *totals.columns
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers that are transitively linked by a shared e-mail address or phone number, for identity review.

    E-mails are compared ignoring ASCII case and surrounding spaces, and phone numbers by their digits. The cluster ID
    is the smallest customer key. Customers with no shared contact details are omitted.
    """
    customers = Warehouse(spark, source).customers.filter(all_not_null("customer_key"))
    normalized = customers.select(
        "customer_key",
        normalize_text("email").alias("email"),
        extract_digits("phone").alias("phone"),
    )
    contacts = (
        normalized.unpivot("customer_key", ["email", "phone"], "kind", "text")
        .filter("text != ''")
        .select("customer_key", concat_ws(":", "kind", "text").alias("contact"))
    )
    with Workspace(spark) as workspace:
        contact_flags = contacts.groupBy("contact").agg(
            expr("min(customer_key) < max(customer_key) AS is_shared")
        )
        shared_contacts = workspace.keep(
            contact_flags.filter("is_shared").select("contact")
        )
        contact_edges = workspace.keep(
            look_up(contacts, how="left_semi", contact=shared_contacts)
        )
        clusters = group_by_shared_link(
            contact_edges, "customer_key", "contact", workspace
        )
        is_unverified = false_if_null(col("kyc_status").isin(*policy.UNVERIFIED_KYC))
        kyc_flags = customers.groupBy("customer_key").agg(
            bool_or(is_unverified).alias("unverified")
        )
        members = workspace.hand_over(
            clusters.toDF("customer_key", "cluster_id").join(kyc_flags, "customer_key")
        )
    totals = members.groupBy("cluster_id").agg(
        row_count().alias("cluster_size"),
        count_if("unverified").alias("unverified_customers"),
    )
    return look_up(members.drop("unverified"), cluster_id=totals).select(
        "customer_key", *totals.columns
    )


def _build_basket_pairs(edges: DataFrame) -> DataFrame:
    """Return distinct pairs of merchant baskets, ``side_a`` and ``side_b``, with the number of customers per pair.

    Most customers have a single basket, which is paired with itself to form one tile. Customers with many merchants
    have them hash-partitioned into several baskets, and each pair of those baskets forms a tile.
    """
    merchant_counts = (
        edges.groupBy("customer_key")
        .agg(row_count().alias("merchants"))
        .filter("merchants > 1")
    )
    baskets = (
        look_up(edges, how="inner", customer_key=merchant_counts)
        .withColumn("baskets", ceil(col("merchants") / TILE_SIZE))
        .groupBy(
            "customer_key",
            "baskets",
            pmod(xxhash64("merchant_key"), "baskets").alias("own"),
        )
        .agg(
            sort_array(collect_list(struct("merchant_key", "customers"))).alias(
                "basket"
            )
        )
        .selectExpr(
            "customer_key",
            "own",
            "explode(sequence(0, baskets - 1)) AS other",
            "basket",
        )
    )
    side_a = baskets.toDF("customer_key", "a", "b", "side_a")
    side_b = baskets.toDF("customer_key", "b", "a", "side_b")
    return deduplicate_with_counts(
        side_a.join(side_b, ["customer_key", "a", "b"]).select("side_a", "side_b")
    )


def _count_shared_customers(edges: DataFrame) -> DataFrame:
    """Count shared customers for each pair of merchants that has at least one.

    Every generated pair appears in the result, so none can be pruned. However, identical baskets are deduplicated
    before they are exploded, and the tiles of a high-degree customer are distributed across the cluster.
    """
    # With only the grouping columns as keys, Spark would drop this shuffle and coalesce partitions before the explode.
    tiles = _build_basket_pairs(edges).repartition(
        fixed_partitions(edges.sparkSession), "side_a", "side_b", "copies"
    )
    return (
        tiles.selectExpr(
            "inline(side_a) AS (merchant_a, customers_a)", "side_b", "copies"
        )
        .selectExpr(
            "merchant_a",
            "customers_a",
            "inline(side_b) AS (merchant_b, customers_b)",
            "copies",
        )
        .filter("merchant_a < merchant_b")
        .groupBy("merchant_a", "merchant_b", "customers_a", "customers_b")
        .agg(F.sum("copies").alias("shared_customers"))
    )


def shell_merchant_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of shell merchants that share customers, and measure the overlap of their customer bases.

    ``overlap_pct`` is the Jaccard similarity as a percentage. A high value suggests one operator behind both.
    """
    edges = materialize_temp(
        payment_links(_shell_payments(Warehouse(spark, source))).drop("payments")
    )
    customer_counts = edges.groupBy("merchant_key").agg(row_count().alias("customers"))
    pairs = _count_shared_customers(
        materialize_temp(look_up(edges, merchant_key=customer_counts))
    )
    union_size = expr("customers_a + customers_b - shared_customers")
    return pairs.withColumn("overlap_pct", percent("shared_customers", union_size))
