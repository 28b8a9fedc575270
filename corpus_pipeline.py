"""Pipeline from raw documents to training sequences: language filtering, three deduplication stages, and packing.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, regardless of name.
See each stage's operator in ``riskloom.llm`` for how it handles nulls, empty and long texts, duplicate rows and
empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.corpus import SMALL_BATCH_CONF, read_table, working_tables
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.language_id import drop_rejected, fit_languages
from riskloom.llm.packing import bucket_by_length
from riskloom.llm.queries import (
    SEQUENCE_COLUMNS,
    split_documents_for_packing,
    is_held_out,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.substring_dedup import remove_repeats
from riskloom.operators.joins import is_plain_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the document labels."""
    with working_tables(spark, SMALL_BATCH_CONF) as workspace:
        return workspace.hand_over(
            drop_rejected(docs, fit_languages(docs.filter(~is_held_out())))
        )


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. No rows are dropped, and ``n_chars``
    is recomputed if present."""
    deduplicated = remove_repeats(docs, window=50, count_as=None)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token ``ids``. A null or empty text yields only the end token."""
    return bucket_by_length(split_documents_for_packing(docs)).select(
        *SEQUENCE_COLUMNS, "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copy),
    ("simhash_near_dedup", keep_first_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    with working_tables(spark, SMALL_BATCH_CONF) as workspace:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for _, stage in cleaning_stages:
            result = stage(spark, docs, sf_dir)
            docs = result if is_plain_scan(result) else workspace.keep(result)
        return workspace.hand_over(final_stage(spark, docs, sf_dir))
