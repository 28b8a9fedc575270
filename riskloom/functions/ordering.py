"""Sort orders that treat null as the largest value, the opposite of Spark's default."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys for the columns, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def descending(column: str) -> Column:
    """Return a descending sort key for the column, with nulls first."""
    return desc_nulls_first(column)


def sortable_row(*columns: str) -> Column:
    """Build a struct of the columns that sorts like :func:`ascending`, for use with ``min``."""
    fields = ", ".join(f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return expr(f"struct({fields})")
