"""Helpers for creating, selecting, deduplicating and combining rows."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from riskloom.functions.measures import row_count
from riskloom.functions.ordering import ascending, descending, sortable_row


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(by_column), schema)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. The inputs are computed in parallel, with no join."""
    rows = union_by_name(summaries)
    return rows.selectExpr(*[f"max({name}) AS {name}" for name in rows.columns])


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Spark pushes a filter below a projection by inlining the whole expression at every reference. It cannot push
    one below a generator, so the columns are produced by a single-row generator.
    """
    values = struct([value.alias(name) for name, value in columns.items()])
    return rows.select("*", inline(array(values)))


def top_rows(rows: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, nulls first. The other columns break ties deterministically."""
    tie_breakers = [name for name in rows.columns if name != order_by]
    return rows.orderBy(descending(order_by), *ascending(*tie_breakers)).limit(limit)


def first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return each key's first row, ordered by the other columns with nulls last, and its row count as ``copies``.

    Unlike a ranking window, this is partially aggregated before the shuffle, which matters for hot keys.
    """
    value_columns = [name for name in rows.columns if name != key]
    first_rows = rows.groupBy(key).agg(
        F.min(sortable_row(*value_columns)).alias("chosen"), row_count().alias("copies")
    )
    return first_rows.selectExpr(
        key, *[f"chosen.{name}" for name in value_columns], "copies"
    )


def deduplicate_with_counts(
    rows: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``sum_columns``, which are summed, and add each group's size as ``copies``."""
    group_columns = [name for name in rows.columns if name not in sum_columns]
    return rows.groupBy(group_columns).agg(
        *[F.sum(name).alias(name) for name in sum_columns], row_count().alias("copies")
    )
