"""Schemas of the warehouse and feed tables.

No constraints are enforced: every column is nullable, keys may be duplicated and foreign keys may be orphaned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

KEY_TYPE = LongType()
FLAG_TYPE = IntegerType()

# The star schema, with columns in export order. Varchar lengths are in code points and are enforced on load.
WAREHOUSE_TABLES: dict[str, dict[str, DataType]] = {
    "dim_account": {
        "account_key": KEY_TYPE,
        "account_id": VarcharType(25),
        "customer_key": KEY_TYPE,
        "account_type": VarcharType(25),
        "currency": VarcharType(5),
        "credit_limit": DecimalType(10, 2),
        "current_balance": DecimalType(10, 2),
        "account_status": VarcharType(25),
        "open_date": DateType(),
        "balance_tier": VarcharType(10),
    },
    "dim_customer": {
        "customer_key": KEY_TYPE,
        "customer_id": VarcharType(25),
        "first_name": VarcharType(25),
        "last_name": VarcharType(25),
        "full_name": VarcharType(50),
        "email": VarcharType(100),
        "phone": VarcharType(20),
        "country": VarcharType(50),
        "city": VarcharType(50),
        "location_key": KEY_TYPE,
        "kyc_status": VarcharType(25),
        "preferred_channel": VarcharType(50),
        "join_date": DateType(),
        "customer_segment": VarcharType(50),
        "is_fraud_target": FLAG_TYPE,
    },
    "dim_date": {
        "date_key": KEY_TYPE,
        "full_date": DateType(),
        "day_of_week": VarcharType(15),
        "day_number": IntegerType(),
        "week_number": IntegerType(),
        "month_number": IntegerType(),
        "month_name": VarcharType(15),
        "quarter_number": IntegerType(),
        "quarter_name": VarcharType(5),
        "year_number": IntegerType(),
        "is_weekend": FLAG_TYPE,
        "is_month_end": FLAG_TYPE,
    },
    "dim_location": {
        "location_key": KEY_TYPE,
        "country": VarcharType(50),
        "city": VarcharType(50),
        "region": VarcharType(50),
        "is_high_risk_country": FLAG_TYPE,
    },
    "dim_merchant": {
        "merchant_key": KEY_TYPE,
        "merchant_name": VarcharType(50),
        "merchant_category": VarcharType(50),
        "is_shell_merchant": FLAG_TYPE,
        "risk_rating": VarcharType(10),
        "country": VarcharType(50),
    },
    "fact_transactions": {
        "transaction_key": KEY_TYPE,
        "transaction_id": VarcharType(25),
        "customer_key": KEY_TYPE,
        "account_key": KEY_TYPE,
        "merchant_key": KEY_TYPE,
        "location_key": KEY_TYPE,
        "date_key": KEY_TYPE,
        "transaction_datetime": TimestampNTZType(),
        "transaction_date": DateType(),
        "transaction_hour": IntegerType(),
        "transaction_type": VarcharType(30),
        "channel": VarcharType(30),
        "amount_usd": DecimalType(12, 2),
        "currency": VarcharType(5),
        "is_flagged": FLAG_TYPE,
        "fraud_type": VarcharType(50),
        "is_off_hours": FLAG_TYPE,
        "status": VarcharType(20),
    },
}

TRANSACTION_COLUMNS = list(WAREHOUSE_TABLES["fact_transactions"])

# Maps each CSV line feed to its target tables.
EXPORT_FEEDS = {
    "csv_lines": ("dim_account", "dim_customer", "dim_merchant", "fact_transactions"),
    "csv_lookup_lines": ("dim_date", "dim_location"),
}

_EXPORT_LINE_COLUMNS = {
    "line_id": LongType(),
    "target_table": StringType(),
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
}

# Raw CSV exports (one row per line) and transaction updates (each carrying a full replacement row).
FEED_TABLES: dict[str, dict[str, DataType]] = {
    **dict.fromkeys(EXPORT_FEEDS, _EXPORT_LINE_COLUMNS),
    "transaction_updates": {
        "update_id": LongType(),
        "received_at": TimestampNTZType(),
        "is_deleted": FLAG_TYPE,
        **WAREHOUSE_TABLES["fact_transactions"],
    },
}


def stored_schema(table: str) -> StructType:
    """Return a table's Parquet schema, with varchar columns mapped to plain strings."""
    columns = (WAREHOUSE_TABLES | FEED_TABLES)[table]
    return StructType(
        [
            StructField(col, StringType() if isinstance(dtype, VarcharType) else dtype)
            for col, dtype in columns.items()
        ]
    )
