"""Parallel reader for CSV files with multiline quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This reader splits files on line boundaries as usual.
A line starts inside a quoted field if an odd number of quotes precede it, which is computed from per-block counts.
"""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from riskloom.functions.exact import zero_if_null, integer_divide
from riskloom.functions.text import count_occurrences
from riskloom.operators.timeline import STRICTLY_EARLIER
from riskloom.sources.csv_files import CSV_EXTENSIONS, CsvExports, with_line_numbers
from riskloom.sources.schemas import WAREHOUSE_TABLES
from riskloom.sources.storage import Location, path_depth, materialize_temp

LINES_PER_BLOCK = 100_000
# Only text columns can contain line breaks, so their combined length bounds the line breaks in a valid record.
MAX_LINE_BREAKS = max(
    sum(getattr(dtype, "length", 0) for dtype in columns.values())
    for columns in WAREHOUSE_TABLES.values()
)


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add ``start``, the first line number of each line's record, and ``is_whole``, true for single-line records.

    A line with an odd number of quotes toggles the quote state, alternately opening and closing a multiline record.
    """
    toggle_line_no = when(count_occurrences("line_text", '"') % 2 == 1, col("line_no"))
    tagged_lines = lines.withColumns(
        {"block": integer_divide("line_no", LINES_PER_BLOCK), "toggle": toggle_line_no}
    )
    preceding_blocks = (
        Window.partitionBy("file_name").orderBy("block").rowsBetween(*STRICTLY_EARLIER)
    )
    block_start_states = tagged_lines.groupBy("file_name", "block").agg(
        zero_if_null(F.sum(count("toggle")).over(preceding_blocks)).alias(
            "earlier_toggles"
        ),
        F.max(F.max("toggle")).over(preceding_blocks).alias("earlier_toggle"),
    )
    preceding_lines = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_no")
        .rowsBetween(*STRICTLY_EARLIER)
    )
    in_quotes = (
        col("earlier_toggles") + count("toggle").over(preceding_lines)
    ) % 2 == 1
    opening_line_no = coalesce(F.max("toggle").over(preceding_lines), "earlier_toggle")
    return tagged_lines.join(
        materialize_temp(block_start_states), ["file_name", "block"]
    ).select(
        *lines.columns,
        when(in_quotes, opening_line_no).otherwise(col("line_no")).alias("start"),
        (~in_quotes & isnull("toggle")).alias("is_whole"),
    )


def assemble_records(lines: DataFrame, line_end: str = "\n") -> DataFrame:
    """Merge numbered lines into records with the same columns, keeping the first line's ``line_id`` and ``line_no``.

    An unmatched quote can turn the rest of a file into one record, so records are truncated to the maximum number of
    lines a valid record can have. A truncated record ends inside quotes and is therefore still malformed.
    """
    with_start = _with_record_start(lines)
    fragments = with_start.filter(
        ~col("is_whole") & (expr("line_no - start") <= MAX_LINE_BREAKS)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    merged = fragments.groupBy("target_table", "file_name", "start").agg(
        F.min("line_id").alias("line_id"),
        array_join(sorted_lines["line_text"], line_end).alias("line_text"),
    )
    return (
        with_start.filter("is_whole")
        .select(lines.columns)
        .unionByName(merged.withColumnRenamed("start", "line_no"))
    )


class MultilineCsvExports(CsvExports):
    """A :class:`CsvExports` variant for files whose records end only at an unquoted ``line_end``.

    Any other line break is treated as data, so Windows files need a carriage return in ``line_end``. In addition to
    ``<table>*.csv``, every file under a ``<table>`` directory is an export, named by its path relative to ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: Location, line_end: str = "\n"):
        super().__init__(spark, folder)
        self._line_end = line_end

    def raw_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read each ``line_text`` with its ``file_name`` and the start offset of its input ``split``."""
        if isinstance(reader, DataStreamReader):
            raise ValueError(
                "Records that span lines can be loaded in batches, but not as a stream."
            )
        lines = reader.text(
            self._folder, lineSep=self._line_end, recursiveFileLookup=True
        )
        split_offset = expr("_metadata.file_block_start AS split")
        line_text = expr("value AS line_text")
        export_pattern = f"(?i)^({'|'.join(WAREHOUSE_TABLES)})(/|[^/]*({'|'.join(map(re.escape, CSV_EXTENSIONS))})$)"
        file_lines = lines.select(
            self._relative_path().alias("file_name"), split_offset, line_text
        )
        return file_lines.filter(col("file_name").rlike(export_pattern))

    def _relative_path(self) -> Column:
        prefix_pattern = (
            f"^[^:/]+:(//[^/]*)?(/[^/]+){{{path_depth(self._spark, self._folder)}}}/"
        )
        encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))

    @cached_property
    def _lines(self) -> DataFrame:
        return materialize_temp(
            assemble_records(
                with_line_numbers(self.raw_lines(self._spark.read)), self._line_end
            )
        )
