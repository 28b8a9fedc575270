"""Builders for small test warehouses. All customers, merchants, contact details and payments are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import FEED_TABLES, WAREHOUSE_TABLES, stored_schema

EARLY, LATE = date(2024, 4, 30), date(2024, 5, 1)


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Omitted columns are null; decimals may be strings."""
    schema = to_arrow_schema(stored_schema(table))
    assert all(set(row) <= set(schema.names) for row in rows)
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed = [
        {
            k: Decimal(v) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed, schema)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in WAREHOUSE_TABLES | FEED_TABLES:
        pq.write_table(
            arrow_table(table, tables.pop(table, [])), folder / f"{table}.parquet"
        )
    assert not tables
    return folder


def read_rows(folder: Path, table: str) -> list[dict]:
    """Read all rows of a table in ``folder`` without using Spark."""
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def make_payments(count: int = 1, **columns) -> list[dict]:
    """Return ``count`` identical transactions with the given column values."""
    return [dict(columns) for _ in range(count)]


def make_export_lines(
    table: str, files: dict[str, list[str]], first_id: int = 0
) -> list[dict]:
    """Return one row per export file line, prepending a header line to each file."""
    lines = [
        {
            "target_table": table,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(["header", *file_lines], start=1)
    ]
    return [{**line, "line_id": first_id + index} for index, line in enumerate(lines)]


_KEYS = [-(2**63), -1, 0, *range(1, 21), 2**32 + 1, 2**63 - 1]
_COUNTRIES = ["Aldor", "aldor", "Brenn", "Cyrr", "￮land", "\U0001f30dland"]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "-25.50",
    "10",
    "10",
    "33.33",
    "120.05",
    "120.05",
    "999.99",
]
_LARGE_AMOUNTS = ["5000", "9999.99", "10000", "25000", "60000"]
# Covers day boundaries, the period cutoff, a leap day, and the daylight saving time gap and overlap.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 5, 7, 11, 59),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 4, 30, 22, 59, 59, 700_000),
    datetime(2024, 5, 2, 5, 0),
    datetime(2024, 7, 31, 23, 30),
    datetime(2024, 11, 3, 0, 45),
]
# Gaps in seconds, on both sides of the rounding boundaries and the one-hour threshold.
_GAPS = [
    0,
    0,
    0.299_999,
    0.3,
    45,
    900,
    3_600,
    3_600.000_001,
    3_600.299_999,
    3_600.3,
    86_400,
    30 * 86_400,
]


def _inject_nulls_and_duplicates(
    rows: list[dict], rng: random.Random, null_rate: float = 0.08
) -> list[dict]:
    """Return the rows in random order, with random nulls across all columns and some exact duplicates."""
    dirty_rows = [
        {
            name: None if rng.random() < null_rate else value
            for name, value in row.items()
        }
        for row in rows
    ]
    dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 6)
    return rng.sample(dirty_rows, len(dirty_rows))


def _make_episode(rng: random.Random) -> list[dict]:
    """Generate a short burst of transactions for one customer, either all flagged or mostly unflagged."""
    customer_key = 1 if rng.random() < 0.3 else rng.choice([*_KEYS, 404])
    is_fraud = customer_key in (2, 3, 4) or rng.random() < 0.15
    timestamp, rows = rng.choice(_TIMESTAMPS), []
    for _ in range(rng.randint(1, 9)):
        timestamp += timedelta(seconds=rng.choice(_GAPS))
        day = timestamp.date() + timedelta(days=rng.random() < 0.05)
        rows.append(
            {
                "transaction_key": rng.randrange(-5, 900),
                "transaction_id": rng.choice(["T", "t", "T "])
                + str(rng.randrange(250)),
                "customer_key": customer_key,
                "account_key": (
                    customer_key if rng.random() < 0.9 else rng.choice(_KEYS)
                ),
                "merchant_key": rng.choice(
                    _KEYS[:9] if is_fraud else [*_KEYS[2:], 404, 405]
                ),
                "location_key": rng.randrange(4) if is_fraud else rng.randrange(2, 13),
                "date_key": day.toordinal() + (rng.random() < 0.05),
                "transaction_datetime": timestamp,
                "transaction_date": day,
                "transaction_hour": (
                    timestamp.hour if rng.random() < 0.8 else rng.randrange(24)
                ),
                "transaction_type": rng.choice(["Purchase", "Wire Transfer"]),
                "channel": rng.choice(["Web", "web", "Web ", "", "ATM"]),
                "amount_usd": rng.choice(
                    _LARGE_AMOUNTS if is_fraud and rng.random() < 0.5 else _AMOUNTS
                ),
                "currency": "USD",
                "is_flagged": int(is_fraud or rng.random() < 0.03),
                "fraud_type": (
                    rng.choice(["Takeover", "takeover", "Testing"])
                    if is_fraud
                    else None
                ),
                "is_off_hours": int(rng.random() < (0.5 if is_fraud else 0.15)),
                "status": rng.choice(["Completed", "Reversed"]),
            }
        )
    return rows


def _make_corrections(transactions: list[dict], rng: random.Random) -> list[dict]:
    updates = []
    for update_id, old in enumerate(
        rng.choices(transactions, k=len(transactions) // 4)
    ):
        delay = timedelta(seconds=rng.choice([-1, 18, 30 * 86_400 + 1, *_GAPS]))
        new = rng.choice(transactions) | {
            "transaction_key": rng.choice([old["transaction_key"]] * 9 + [5_000])
        }
        updates.append(
            new
            | {
                "customer_key": rng.choice([new["customer_key"]] * 9 + [505]),
                "is_flagged": rng.choice([0, 1, 1, None]),
            }
            | {
                "update_id": update_id,
                "received_at": (old["transaction_datetime"] or _TIMESTAMPS[1]) + delay,
            }
            | {"is_deleted": int(rng.random() < 0.2)}
        )
    return _inject_nulls_and_duplicates(updates, rng, null_rate=0)


def make_edge_case_tables(seed: int, num_episodes: int = 220) -> dict[str, list[dict]]:
    """Generate a warehouse with many ties, boundary values, nulls, duplicate rows and keys, and orphan foreign keys."""
    rng = random.Random(seed)
    transactions = _inject_nulls_and_duplicates(
        [row for _ in range(num_episodes) for row in _make_episode(rng)], rng
    )
    keys = _KEYS + rng.choices(_KEYS, k=8)
    days = sorted({row["transaction_date"] for row in transactions} - {None})
    dimensions = {
        "dim_customer": [
            {
                "customer_key": key,
                "full_name": rng.choice(["Ana", "ana", "Zoë", "￮", "\U0001f600"]),
                "email": rng.choice(
                    [
                        "",
                        " ",
                        f" User{rng.randrange(25)}@Mail.test",
                        f"user{rng.randrange(25)}@mail.test",
                    ]
                ),
                "phone": rng.choice(
                    ["n/a", f"+0 (0) {rng.randrange(25)}", f"00{rng.randrange(25)}"]
                ),
                "country": rng.choice(_COUNTRIES),
                "location_key": rng.randrange(14),
                "kyc_status": rng.choice(["Verified", "Pending", "Expired", "expired"]),
                "preferred_channel": rng.choice(["Web", "ATM"]),
                "customer_segment": rng.choice(["Retail", "Premium"]),
                "is_fraud_target": rng.choice([0, 0, 0, 1, 1, 2]),
            }
            for key in [*keys, 77]
        ],
        "dim_account": [
            {
                "account_key": key,
                "account_id": f"A{key % 1_000}",
                "customer_key": key if rng.random() < 0.7 else rng.choice(_KEYS),
                "account_type": rng.choice(["Savings", "Current"]),
                "current_balance": rng.choice(_AMOUNTS),
                "account_status": rng.choice(
                    ["Active", "Closed", " CLOSED ", "closed\t"]
                ),
                "open_date": rng.choice(_TIMESTAMPS).date(),
            }
            for key in keys[1:]
        ],
        "dim_merchant": [
            {
                "merchant_key": key,
                "merchant_name": rng.choice(["Corner Shop", "Front Ltd"]),
                "merchant_category": "Retail",
                "is_shell_merchant": int(
                    rng.random() < (0.8 if key in _KEYS[:7] else 0.1)
                ),
                "risk_rating": rng.choice(["Low", "High"]),
                "country": rng.choice(_COUNTRIES[:2]),
            }
            for key in [*keys, 77]
        ],
        "dim_location": [
            {
                "location_key": key,
                "country": rng.choice(_COUNTRIES),
                "is_high_risk_country": int(key < rng.randint(2, 5)),
            }
            for key in [*range(12), *rng.choices(range(12), k=4)]
        ],
        "dim_date": [
            {
                "date_key": day.toordinal() + (rng.random() < 0.1),
                "full_date": day,
                "day_of_week": f"{day:%A}",
                "month_number": day.month,
                "month_name": f"{day:%B}",
                "quarter_name": f"Q{(day.month + 2) // 3}",
                "year_number": day.year,
                "is_weekend": int(day.weekday() > 4),
            }
            for day in days
        ],
    }
    dirty_dims = {
        table: _inject_nulls_and_duplicates(rows, rng)
        for table, rows in dimensions.items()
    }
    return dirty_dims | {
        "fact_transactions": transactions,
        "transaction_updates": _make_corrections(transactions, rng),
    }


def make_skewed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a skewed edge-case warehouse where one transaction, duplicated or rekeyed, is a third of the fact table.

    Duplicates of its customer's row make up a third of the customer table.
    """
    tables = make_edge_case_tables(seed)
    transactions, customers = tables["fact_transactions"], tables["dim_customer"]
    customers_by_key = {row["customer_key"]: row for row in customers}
    hot_row = next(
        row
        for row in transactions
        if None not in row.values() and row["customer_key"] in customers_by_key
    )
    rekeyed_rows = [
        hot_row | {"transaction_key": key} for key in range(len(transactions) // 4)
    ]
    transactions += rekeyed_rows + [hot_row] * len(rekeyed_rows)
    customers += [customers_by_key[hot_row["customer_key"]]] * (len(customers) // 2 + 1)
    return tables
