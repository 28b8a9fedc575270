"""Predicates on transaction rows and aggregate expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    every,
    expr,
    lit,
    when,
)

from riskloom import policy
from riskloom.functions.exact import (
    average,
    cents,
    stddev_from_sums,
    cents_to_dollars,
    zero_if_null,
    squared,
)


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null, in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def false_if_null(condition: Column | str) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def one_if(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def is_flagged() -> Column:
    """Check whether the transaction is flagged as suspicious."""
    return expr("is_flagged = 1")


def in_off_hours() -> Column:
    """Check whether ``transaction_hour`` is in off hours. The source's ``is_off_hours`` flag may disagree."""
    return col("transaction_hour").between(*policy.OFF_HOURS)


def in_business_hours() -> Column:
    """Check whether ``transaction_hour`` is in business hours."""
    return col("transaction_hour").between(*policy.BUSINESS_HOURS)


def flagged_cents() -> Column:
    """Return the amount in cents if the transaction is flagged, otherwise null."""
    return when(is_flagged(), cents())


def row_count() -> Column:
    """Aggregate: the row count, including duplicates."""
    return expr("count(*)")


def weighted_sum(value: Column | int = 1) -> Column:
    """Aggregate: the sum of a value weighted by the joined ``copies`` count. Unmatched rows have weight 1."""
    return F.sum(expr("coalesce(copies, 1)") * value)


def customer_count() -> Column:
    """Aggregate: the exact distinct count of non-null customer keys."""
    return count_distinct("customer_key")


def all_flagged() -> Column:
    """Aggregate: whether every row is flagged. A null flag counts as unflagged."""
    return every(false_if_null(is_flagged()))


def total_cents() -> Column:
    """Aggregate: the total amount in cents, for further aggregation; null if there are no amounts."""
    return F.sum(cents())


def volume() -> Column:
    """Aggregate: the total amount in dollars; null if there are no amounts."""
    return cents_to_dollars(total_cents())


def volume_where(condition: Column) -> Column:
    """Aggregate: the total amount of the rows matching a condition; 0 if there are no such amounts."""
    return cents_to_dollars(zero_if_null(F.sum(when(condition, cents()))))


def mean_amount() -> Column:
    """Aggregate: the mean of the non-null amounts, to two decimal places."""
    return average(total_cents(), count("amount_usd"))


def amount_stddev() -> Column:
    """Aggregate: the sample standard deviation of the non-null amounts, to two decimal places."""
    return stddev_from_sums(count("amount_usd"), total_cents(), F.sum(squared(cents())))


def flagged_volume() -> Column:
    """Aggregate: the sum of the flagged amounts; null if there are none."""
    return cents_to_dollars(F.sum(flagged_cents()))


def flagged_volume_over_all_rows() -> Column:
    """Aggregate: flagged volume with unflagged rows as 0, so null only if every row is flagged with a null amount."""
    return cents_to_dollars(F.sum(flagged_cents().otherwise(0)))
