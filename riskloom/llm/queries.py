"""Jobs that each apply one corpus operator to a full source table using production settings.

A source is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) and ``pages.parquet`` (page_id, url, html). Each job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, trim

from riskloom.llm.corpus import read_table, collapse_whitespace, get_tokenizer_path
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.extraction import extract_text
from riskloom.llm.language_id import fit_languages, identify_languages
from riskloom.llm.packing import bucket_by_length, decompose
from riskloom.llm.piece_lattice import encode
from riskloom.llm.quality import fit_log_ratios, evaluate_quality
from riskloom.llm.sharding import write_shards
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.substring_dedup import remove_repeats
from riskloom.sources.storage import Location, new_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def split_documents_for_packing(
    docs: DataFrame, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Split documents into chunks for sequence packing, each with its token ``ids`` and ``ids_crc32`` checksum."""
    chunks = decompose(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def document_shards(
    spark: SparkSession, source: Location, output: str | None = None, shards: int = 64
) -> DataFrame:
    """Write sharded documents to a new directory and read back each document's shard assignment."""
    sharded = write_shards(
        read_table(spark, source, "documents"),
        output or new_folder(spark, "shards"),
        shards,
    )
    return sharded.select(
        "doc_id", "slot", "shard", octet_length("text").cast("long").alias("n_bytes")
    )


def repeated_passages(spark: SparkSession, source: Location) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated = remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalized = deduplicated.select(
        "doc_id", "n_removed", trim(collapse_whitespace("text")).alias("words")
    )
    word_count_expr = (
        "octet_length(words) - octet_length(replace(words, ' ', '')) + int(words != '')"
    )
    return normalized.selectExpr(
        "doc_id",
        f"n_removed + {word_count_expr} AS n_words",
        "n_removed",
        "sha2(words, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """For each document, return the first document with the same text (ignoring whitespace) and the group size."""
    return find_exact_duplicates(read_table(spark, source, "documents"))


def near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming distance <= 3 per edge)."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def piece_ids(
    spark: SparkSession, source: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    encoded = encode(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(array_size(ids)) AS n_pieces", "round_trip"
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Identify each document's language using models trained on 75% of the documents."""
    docs = read_table(spark, source, "documents")
    models = fit_languages(docs.filter(~is_held_out()))
    held_out = coalesce(is_held_out(), lit(False)).alias("held_out")
    return identify_languages(docs.select("doc_id", held_out, "text"), models).drop(
        "text"
    )


def page_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Extract each web page's main content as plain text, along with its length in code points."""
    extracted = extract_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Return quality metrics and flags per document, using those labeled high-quality and not toxic as the target."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    trusted = read_table(spark, source, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return evaluate_quality(docs, fit_log_ratios(docs, trusted)).drop("text")


def packed_sequences(
    spark: SparkSession, source: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return each document chunk's position in sequences of up to 4,096 tokens, with a checksum of its token ids."""
    chunks = split_documents_for_packing(
        read_table(spark, source, "documents"), tokenizer_dir
    )
    return bucket_by_length(chunks.drop("ids")).select(*SEQUENCE_COLUMNS)
