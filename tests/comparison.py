"""Helpers for running SQL in DuckDB and comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.schemas import FEED_TABLES, WAREHOUSE_TABLES


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in WAREHOUSE_TABLES | FEED_TABLES:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table if isinstance(table, list) else table.to_pylist()


def values(result: DataFrame | pa.Table | list[dict], *columns: str) -> list:
    """Collect the given columns in row order, as tuples or as scalars for a single column."""
    selected = [tuple(row[name] for name in columns) for row in records(result)]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected, where: str = "result") -> None:
    """Assert that two results match exactly, including duplicate counts and column order but ignoring row order."""
    actual_rows, expected_rows = (
        Counter(map(_to_hashable, records(result))) for result in (actual, expected)
    )
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not unexpected and not missing, (
        f"{where}: {len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:2]}"
    )
