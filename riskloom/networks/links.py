"""The bipartite payment graph, in which transactions link customers to merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.measures import all_not_null, row_count

# Maps each side of the bipartite graph to the other side.
OPPOSITE_SIDE = {"customer": "merchant", "merchant": "customer"}


def payment_links(transactions: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate transactions into one edge per customer-merchant pair, with a ``payments`` count and ``agg_exprs``."""
    valid_df = transactions.filter(all_not_null("customer_key", "merchant_key"))
    return valid_df.groupBy("customer_key", "merchant_key").agg(
        row_count().alias("payments"), *agg_exprs
    )


def member_columns(side: str) -> list[Column]:
    """Return ``member_type`` and ``member_key``, which distinguish a customer from a merchant with the same key."""
    return [lit(side).alias("member_type"), col(f"{side}_key").alias("member_key")]
