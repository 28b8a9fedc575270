"""Tests for CSV loading. All corrupted lines in this file are synthetic test data."""

import bz2
import gzip
import random
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
    VarcharType,
)

from riskloom.etl import loading
from riskloom.session import session_settings
from riskloom.sources.csv_files import CsvExports
from riskloom.sources.schemas import WAREHOUSE_TABLES
from riskloom.streaming.ingest import stream_csv_ingest
from tests.builders import make_export_lines, read_rows, write_tables
from tests.comparison import assert_same_rows, records, values


def split_record(line: str) -> list[str | None] | None:
    """Split a CSV line into fields in plain Python, or return None if its quoting is malformed."""
    fields, pending = [], []
    for token in line.split(","):
        pending.append(token)
        raw = ",".join(pending)
        if raw.count('"') % 2:
            continue
        pending = []
        if '"' not in raw:
            fields.append(raw or None)
        elif raw[0] == raw[-1] == '"' and '"' not in raw[1:-1].replace('""', ""):
            fields.append(raw[1:-1].replace('""', '"'))
        else:
            return None
    return None if pending else fields


def parse_field(text: str, data_type):
    """Parse ``text`` as ``data_type``, raising ValueError if it is invalid."""
    if isinstance(data_type, VarcharType):
        value, valid = text, len(text) <= data_type.length
    elif isinstance(data_type, DateType):
        value = date.fromisoformat(text)
        valid = value.isoformat() == text
    elif isinstance(data_type, TimestampNTZType):
        value = datetime.fromisoformat(text)
        valid = len(text) in (19, *range(21, 27)) and value.isoformat(
            " ", "microseconds"
        ).startswith(text)
    elif not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        value, valid = None, False
    elif isinstance(data_type, DecimalType):
        value = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=999)
        )
        valid = abs(value) < 10 ** (data_type.precision - 2)
    else:
        value = int(text)
        limit = 2 ** (31 if isinstance(data_type, IntegerType) else 63)
        valid = -limit <= value < limit
    if not valid:
        raise ValueError(text)
    return value


def validate_line(line: dict) -> dict:
    """Return the line with its parsed ``row``, or with a rejection ``reason`` and ``column_name``."""
    schema = WAREHOUSE_TABLES[line["target_table"]]
    fields = split_record(line["line_text"])
    if fields is None or len(fields) != len(schema):
        return line | {"reason": "malformed", "column_name": None}
    row = {}
    for (name, data_type), text in zip(schema.items(), fields, strict=True):
        try:
            row[name] = None if text is None else parse_field(text, data_type)
        except ValueError:
            return line | {
                "reason": (
                    "too_long" if isinstance(data_type, VarcharType) else "bad_value"
                ),
                "column_name": name,
            }
    return line | {"row": row}


def validate_files(source_dir) -> dict[tuple[str, str], list[dict]]:
    """Return the validation result for each data line, grouped by target table and file name."""
    files = defaultdict(list)
    for line in read_rows(source_dir, "csv_lines") + read_rows(
        source_dir, "csv_lookup_lines"
    ):
        if line["target_table"] in WAREHOUSE_TABLES:
            files[line["target_table"], line["file_name"]] += (
                [validate_line(line)] if line["line_no"] != 1 else []
            )
    return files


def loaded_lines(source_dir, table: str) -> list[dict]:
    valid_files = [
        lines
        for lines in validate_files(source_dir).values()
        if all("row" in line for line in lines)
    ]
    return [
        line for lines in valid_files for line in lines if line["target_table"] == table
    ]


EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        '""""',
        '"a,b"',
        '"a""b"',
        '"',
        'a"b',
        '"a"b',
        ' "a"',
        "\\N",
        "NULL",
        "a\\",
        '"a\\"',
        " a ",
        "a\nb",
    ],
    *[
        "\U0001f600" * 5,
        "\U0001f600" * 6,
        "é" * 3,
        '"' + '""' * 5 + '"',
        "x" * 101,
        '"' + 'x""' * 20_000 + '"',
    ],
    *[
        "0",
        "-0",
        "+7",
        "007",
        '"12"',
        " 1",
        "1 ",
        "1\n",
        "+",
        "1e3",
        "0x1",
        "٣",
        "1L",
        "0" * 60 + "1",
        "9" * 60,
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    *[
        "1.005",
        "-1.005",
        "-0.004",
        "1.",
        ".5",
        "0." + "9" * 60,
        "99999999.994",
        "99999999.995",
        "9999999999.995",
    ],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-13-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "20240229",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00.000001",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00.1234567",
    ],
    *[
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00",
        "2024-04-31 00:00:00",
    ],
    *["2024-01-01 00:00:00Z", "2024-01-01 00:00:00.", "1,2", "NaN"],
]


@pytest.fixture(scope="module")
def odd_exports(tmp_path_factory):
    """Build one export file per table, column and edge-case value, plus a few file-level edge cases."""
    lines = []
    for table, columns in WAREHOUSE_TABLES.items():
        null_line = "," * (len(columns) - 1)
        texts = [
            null_line[:index] + field + null_line[index:]
            for index in range(len(columns))
            for field in EDGE_CASE_FIELDS
        ]
        files = {f"{index}.csv": [text] for index, text in enumerate(texts)}
        files |= {
            "header.csv": [],
            "copies.csv": [null_line, null_line],
            "Copies.csv": [null_line, "", "", null_line],
        }
        lines += make_export_lines(table, files, first_id=len(lines))
    lines += make_export_lines("DIM_DATE", {"other.csv": ["?"]}, first_id=len(lines))
    random.Random(0).shuffle(lines)
    return write_tables(tmp_path_factory.mktemp("exports"), csv_lines=lines)


@pytest.fixture(params=["sample", "odd_exports"])
def exports(request):
    return request.getfixturevalue(request.param)


def test_invalid_lines_are_quarantined_with_reasons(spark, exports, tmp_path):
    invalid_lines = [
        line
        for lines in validate_files(exports).values()
        for line in lines
        if "reason" in line
    ]
    expected = [
        {name: line[name] for name in loading.REJECT_COLUMNS} for line in invalid_lines
    ]
    assert_same_rows(loading.load_rejects(spark, exports, tmp_path), expected)
    assert_same_rows(read_rows(tmp_path, "quarantine"), expected)


def test_reload_loads_valid_files_and_reports_every_file(spark, exports, tmp_path):
    expected = []
    for (table, name), lines in validate_files(exports).items():
        bad_line_numbers = [line["line_no"] for line in lines if "reason" in line]
        expected.append(
            {
                "target_table": table,
                "file_name": name,
                "data_lines": len(lines),
                "bad_lines": len(bad_line_numbers),
            }
            | {
                "first_bad_line": min(bad_line_numbers, default=None),
                "outcome": "rejected" if bad_line_numbers else "loaded",
            }
            | {"rows_loaded": 0 if bad_line_numbers else len(lines)}
        )
    assert_same_rows(loading.warehouse_reload(spark, exports, tmp_path), expected)
    for table in WAREHOUSE_TABLES:
        assert_same_rows(
            read_rows(tmp_path, table),
            [line["row"] for line in loaded_lines(exports, table)],
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.load_transactions, "fact_transactions"),
        (loading.load_customers, "dim_customer"),
        (loading.load_accounts, "dim_account"),
        (loading.load_merchants, "dim_merchant"),
    ],
)
def test_single_table_load_keeps_line_ids(spark, sample, job, table):
    expected = [
        {"line_id": line["line_id"], **line["row"]}
        for line in loaded_lines(sample, table)
    ]
    assert expected
    assert_same_rows(job(spark, sample), expected)


def test_only_valid_calendar_dates_are_loaded(spark, make_source):
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    source = make_source(
        csv_lookup_lines=make_export_lines(
            "dim_date", {day: [f",{day}" + "," * 10] for day in days}
        )
    )
    loaded = values(loading.load_table(spark, source, "dim_date"), "full_date")
    assert len(loaded) == 365 + 366
    assert sorted(loaded) == sorted(
        line["row"]["full_date"] for line in loaded_lines(source, "dim_date")
    )


def test_streaming_ingest_validates_each_line_independently(spark, exports):
    expected = []
    for (table, name), lines in validate_files(exports).items():
        rows = [line["row"] for line in lines if "row" in line]
        if table == "fact_transactions" and lines:
            amounts = [
                amount for amount in values(rows, "amount_usd") if amount is not None
            ]
            latest = max(
                filter(None, values(rows, "transaction_datetime")), default=None
            )
            expected.append(
                {
                    "file_name": name,
                    "accepted_rows": len(rows),
                    "quarantined_rows": len(lines) - len(rows),
                }
                | {
                    "accepted_volume": sum(amounts) if amounts else None,
                    "latest_transaction_at": latest,
                }
            )
    assert_same_rows(stream_csv_ingest(spark, exports), expected)


def test_reload_overwrites_tables_even_without_new_rows(spark, make_source, tmp_path):
    first_batch = make_export_lines("dim_merchant", {"m.csv": ["1,Shop,,0,,"]})
    first_batch += make_export_lines(
        "dim_location", {"l.csv": ["1,A,,,0"]}, first_id=len(first_batch)
    )
    loading.warehouse_reload(spark, make_source(csv_lines=first_batch), tmp_path)
    second_batch = make_export_lines("dim_merchant", {"m.csv": ['2,"",,1,,']})
    loading.warehouse_reload(
        spark, make_source(csv_lookup_lines=second_batch), tmp_path
    )

    assert values(
        read_rows(tmp_path, "dim_merchant"), "merchant_key", "merchant_name", "country"
    ) == [(2, "", None)]
    assert read_rows(tmp_path, "dim_location") == []


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [
        "header",
        *[f'{key},"Zoë, ""{key}""",,0,,' if key % 50 else "" for key in range(1, 400)],
    ]
    (tmp_path / "dim_merchant_a.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "dim_location.csv").write_text("header\n1,Aldor,,,0\n")
    (tmp_path / "notes.txt").write_text("not an export")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        source = dict(CsvExports(spark, tmp_path))

    lines = records(source["csv_lines"].orderBy("line_no"))
    assert set(values(lines, "target_table")) == {"dim_merchant"}
    assert values(lines, "line_no", "line_text") == list(enumerate(texts, start=1))
    assert len(set(values(lines, "line_id"))) == len(texts)
    lookup_lines = values(source["csv_lookup_lines"], "file_name", "line_no")
    assert sorted(lookup_lines) == [("dim_location.csv", 1), ("dim_location.csv", 2)]


def test_compressed_and_upper_case_exports_are_loaded(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    compressors = {
        "dim_merchant.csv.gz": gzip.compress,
        "DIM_MERCHANT.CSV": bytes,
        "Dim_Merchant_2.CSV.GZ": gzip.compress,
        "dim_merchant_3.csv.bz2": bz2.compress,
    }
    for key, (name, compress) in enumerate(compressors.items()):
        (export_dir / name).write_bytes(compress(f"header\n{key},Shop,,0,,\n".encode()))
    report = loading.warehouse_reload(spark, CsvExports(spark, export_dir), tmp_path)
    assert dict(values(report, "file_name", "rows_loaded")) == dict.fromkeys(
        compressors, 1
    )
    assert sorted(values(read_rows(tmp_path, "dim_merchant"), "merchant_key")) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("job", "files", "error"),
    [
        (loading.warehouse_reload, {}, FileNotFoundError),
        (
            loading.warehouse_reload,
            {"merchants.csv": "header\n", "dim_merchant.csv": ""},
            FileNotFoundError,
        ),
        (
            loading.warehouse_reload,
            {"dim_date.csv": "header\n", "dim_merchant.csv.zip": "PK"},
            ValueError,
        ),
        (loading.load_merchants, {"dim_date.csv": "header\n"}, FileNotFoundError),
    ],
)
def test_missing_or_unsupported_exports_raise_before_any_write(
    spark, make_source, tmp_path, job, files, error
):
    warehouse = make_source(dim_merchant=[{"merchant_key": 1}])
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(error, match="export"):
        job(spark, CsvExports(spark, tmp_path), warehouse)
    assert values(read_rows(warehouse, "dim_merchant"), "merchant_key") == [1]
