"""Read CSV export files as numbered lines for the load jobs."""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.streaming import DataStreamReader

from riskloom.sources.schemas import EXPORT_FEEDS, WAREHOUSE_TABLES
from riskloom.sources.storage import Location, matching_paths, materialize_temp

# Supported export file extensions (case-insensitive). Spark decompresses the compressed formats.
CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2", ".csv.deflate")
# Archive and compression formats that Spark cannot read in every environment.
ARCHIVE_EXTENSIONS = (
    ".7z",
    ".br",
    ".lz4",
    ".rar",
    ".snappy",
    ".tar",
    ".tar.gz",
    ".tgz",
    ".xz",
    ".zip",
    ".zst",
)


def with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_id``, ``target_table`` and ``line_no`` to the output of :meth:`CsvExports.raw_lines`.

    Large files are read as multiple input splits. Lines are numbered within each split and materialized to keep
    their IDs stable. Each split's line numbers are then offset by the line counts of the file's preceding splits.
    """
    lines = materialize_temp(
        raw_lines.withColumn("line_id", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .withColumn("last_line_no", F.sum("lines").over(file_window))
        .withColumn(
            "target_table",
            regexp_extract(lower("file_name"), f"^({'|'.join(WAREHOUSE_TABLES)})", 1),
        )
    )
    line_no = expr("last_line_no - (last_id - line_id) AS line_no")
    lines_with_offsets = lines.join(
        materialize_temp(split_offsets), ["file_name", "split"]
    )
    return lines_with_offsets.select(
        "line_id", "target_table", "file_name", line_no, "line_text"
    )


class CsvExports(Mapping[str, DataFrame]):
    """A source for the load jobs: a directory of UTF-8 files named ``<table>*.csv``, with one record per line.

    File names are case-insensitive and may use any of the ``CSV_EXTENSIONS``. Because a load overwrites tables, the
    directory is rejected if it contains no exports, or an export in an unsupported archive format.
    """

    def __init__(self, spark: SparkSession, export_dir: Location):
        self._spark = spark
        self._folder = os.fspath(export_dir)

    def raw_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read each ``line_text`` with its ``file_name`` and ``split`` start offset, in batch or streaming mode."""
        extension_glob = re.sub(
            "[a-z]",
            lambda match: f"[{match[0]}{match[0].upper()}]",
            ",".join(CSV_EXTENSIONS),
        )
        lines = reader.text(self._folder, pathGlobFilter=f"*{{{extension_glob}}}")
        return lines.selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS split",
            "value AS line_text",
        )

    def require(self, tables: Iterable[str]) -> None:
        """Raise if none of the tables has an export, or if any of their exports uses an unsupported archive format."""
        tables = tuple(tables)
        file_names = [
            path.rpartition("/")[2].lower()
            for path in matching_paths(self._spark, f"{self._folder}/*")
        ]
        export_files = [name for name in file_names if name.startswith(tables)]
        if unsupported := [
            name for name in export_files if name.endswith(ARCHIVE_EXTENSIONS)
        ]:
            raise ValueError(
                f"{self._folder} holds {unsupported[0]}, but exports must end in {', '.join(CSV_EXTENSIONS)}."
            )
        if (
            not export_files
            or self._lines.filter(col("target_table").isin(*tables)).isEmpty()
        ):
            raise FileNotFoundError(
                f"{self._folder} holds no export for {' or '.join(tables)}."
            )

    def __getitem__(self, feed: str) -> DataFrame:
        tables = EXPORT_FEEDS[feed]
        self.require(WAREHOUSE_TABLES)
        return self._lines.filter(col("target_table").isin(*tables))

    def __iter__(self) -> Iterator[str]:
        return iter(EXPORT_FEEDS)

    def __len__(self) -> int:
        return len(EXPORT_FEEDS)

    @cached_property
    def _lines(self) -> DataFrame:
        return with_line_numbers(self.raw_lines(self._spark.read))
