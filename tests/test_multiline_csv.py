"""Tests for multiline CSV records. All merchants and corrupted files here are synthetic test data."""

import gzip

import pytest

from riskloom import cli
from riskloom.etl.loading import reload_multiline_files
from riskloom.session import session_settings
from riskloom.sources import csv_records
from tests.builders import read_rows
from tests.comparison import values

COUNT_COLUMNS = (
    "data_records",
    "bad_records",
    "first_bad_line",
    "rows_loaded",
    "line_breaks_loaded",
)


def make_merchant_record(key: int | str, name: str) -> str:
    escaped_name = name.replace('"', '""')
    return f'{key},"{escaped_name}",,,,\n'


def test_records_are_reassembled_across_splits_and_blocks(spark, tmp_path, monkeypatch):
    names = [
        "plain",
        "two\nlines",
        "\n\n\n",
        'a "quoted\nword",\nand more',
        "return\rand\r\nfeed",
        "\n" * 50,
    ] * 5
    valid_csv = '"a header\nof two lines"\n' + "".join(
        make_merchant_record(key, name) for key, name in enumerate(names)
    )
    files = {
        "dim_merchant 100%+.CSV": (valid_csv.rstrip("\n"), (30, 0, None, 30, 285)),
        "dim_merchant/day=1/too_long": (
            "h\n"
            + make_merchant_record(1, "a\nb")
            + make_merchant_record(2, "\n" * 51),
            (2, 1, 4, 0, 0),
        ),
        "dim_merchant_open.csv": (
            "h\n" + make_merchant_record(1, "a") + '2,"b\n' + "3,c,,,,\n" * 600,
            (2, 1, 3, 0, 0),
        ),
        "dim_merchant_endless.csv": (
            "h\n" + make_merchant_record(1, "\n" * 600) + make_merchant_record(2, "b"),
            (2, 1, 2, 0, 0),
        ),
        "dim_merchant_number.csv": (
            "h\n" + make_merchant_record('"1\n"', "a") + "\n",
            (2, 2, 2, 0, 0),
        ),
        "dim_location.csv": ('"an open header\n1,,,,\n', (0, 0, None, 0, 0)),
    }
    export_dir = tmp_path / "raw exports"
    (export_dir / "dim_merchant/day=1").mkdir(parents=True)
    (export_dir / "dim_merchant_notes.txt").write_text("not an export")
    for name, (text, _) in files.items():
        (export_dir / name).write_bytes(text.encode())

    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 7)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        report = values(
            reload_multiline_files(spark, export_dir, tmp_path / "warehouse"),
            "file_name",
            *COUNT_COLUMNS,
        )
    assert sorted(report) == sorted(
        (name, *counts) for name, (_, counts) in files.items()
    )
    loaded = read_rows(tmp_path / "warehouse", "dim_merchant")
    assert sorted(values(loaded, "merchant_key", "merchant_name")) == list(
        enumerate(names)
    )


def test_cli_loads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "dim_merchant.csv.gz").write_bytes(
        gzip.compress(b'h\r\n1,"a\r\nb\nc",,,,Aldor\r\n')
    )
    output = tmp_path / "warehouse"
    cli.main(
        [
            "run",
            "load_merchants",
            "--csv",
            "--multiline=crlf",
            f"--source={tmp_path}",
            f"--output={output}",
        ]
    )
    assert values(read_rows(output, "dim_merchant"), "merchant_name", "country") == [
        ("a\r\nb\nc", "Aldor")
    ]


def test_missing_exports_raise_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no export"):
        reload_multiline_files(spark, tmp_path, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()
