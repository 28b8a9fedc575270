"""Streaming ingestion of transaction CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from riskloom.etl.loading import get_data_lines, get_rejected_lines
from riskloom.functions.measures import volume
from riskloom.operators.rows import literal_rows, union_by_name
from riskloom.sources.batch_tables import AppendTable
from riskloom.sources.csv_files import CsvExports, with_line_numbers
from riskloom.sources.csv_format import parse_valid_lines, validate_lines
from riskloom.sources.schemas import stored_schema
from riskloom.sources.storage import Location, Workspace
from riskloom.sources.warehouse import Source
from riskloom.streaming.runner import CATCH_UP_TRIGGER, Pace, StreamJob


def _validate_transaction_lines(lines: DataFrame) -> DataFrame:
    return validate_lines(get_data_lines(lines, "fact_transactions"))


def _parse_valid_transactions(validated_lines: DataFrame) -> DataFrame:
    return parse_valid_lines(
        validated_lines.filter("fault IS NULL"),
        "fact_transactions",
        "file_name",
        "line_id",
    )


def stream_csv_ingest(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest transaction exports exactly once as they arrive, and return a cumulative summary per file.

    The source either contains a ``csv_lines`` table or is a :class:`riskloom.sources.csv_files.CsvExports` directory
    to watch. Unlike in a full reload, an invalid line does not block its file: only that line is quarantined.
    """
    job = StreamJob(spark, source, output, "csv_ingest", pace)
    empty_df = literal_rows(spark, [], stored_schema("csv_lines").toDDL())
    facts = AppendTable(
        spark,
        f"{job.folder}/fact_transactions",
        _parse_valid_transactions(_validate_transaction_lines(empty_df)).schema,
    )
    quarantine = AppendTable(
        spark,
        f"{job.folder}/quarantine",
        get_rejected_lines(_validate_transaction_lines(empty_df)).schema,
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        validated_lines = _validate_transaction_lines(lines).persist()
        try:
            facts.append(_parse_valid_transactions(validated_lines), batch_id)
            quarantine.append(get_rejected_lines(validated_lines), batch_id)
        finally:
            validated_lines.unpersist()

    def process_raw_batch(raw_lines: DataFrame, batch_id: int) -> None:
        with Workspace(spark):
            process_batch(with_line_numbers(raw_lines), batch_id)

    if isinstance(source, CsvExports):
        job.run(
            source.raw_lines(job.reader(waiting=source.raw_lines(spark.read))),
            process_raw_batch,
        )
    else:
        job.run(job.read("csv_lines", empty_df.columns), process_batch)
    return (
        union_by_name([facts.read(), quarantine.read()])
        .groupBy("file_name")
        .agg(
            expr("count_if(reason IS NULL) AS accepted_rows"),
            count("reason").alias("quarantined_rows"),
            volume().alias("accepted_volume"),
            F.max("transaction_datetime").alias("latest_transaction_at"),
        )
    )
