"""SentencePiece encoding using a lattice built with DataFrame operations, and the matching decoder.

Each distinct word in the corpus is encoded once, in Spark: its substrings are joined to the piece table, the
resulting edges are grouped by word, and the higher-order ``aggregate`` function runs the Viterbi algorithm on them.

Joining the encodings back with one row per word occurrence would shuffle many times the corpus size. Instead, rows
are shuffled in compressed blocks, and each block looks up each of its distinct words once.
"""

from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    conv,
    expr,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from riskloom.llm.batches import (
    lengths_to_offsets,
    opened,
    pack_by_bucket,
    run_bounds,
    slice_batches,
    slice_texts,
)
from riskloom.llm.corpus import unpack_rows, pack_row, working_tables
from riskloom.llm.piece_model import SYMBOL_FIELDS, PieceModel
from riskloom.operators.joins import look_up
from riskloom.session import shuffle_partitions
from riskloom.sources.storage import Location, materialize_temp

# Text bytes per block. Larger blocks need fewer duplicate word lookups, so they shrink only to increase parallelism.
MIN_BLOCK_BYTES = 1 << 20
MAX_BLOCK_BYTES = 16 << 20
# Number of consecutive rows assigned to the same block, since adjacent rows compress well together.
ROWS_PER_RUN = 32
# Grouping a word's edges takes about 1 KB of memory per character.
WORD_CHARS_PER_TASK = 150_000


def _unpack_symbol(symbol: str) -> SimpleNamespace:
    fields = SYMBOL_FIELDS.items()
    return SimpleNamespace(
        **{
            name: f"(shiftright({symbol}, {low}) & {2**bits - 1}L)"
            for name, (low, bits) in fields
        }
    )


_LEFT = _unpack_symbol("left")
_RIGHT = _unpack_symbol("right")
_PATH_TYPE = "struct<score: double, ids: array<int>, tail: array<bigint>>"

# paths[i] is the best path over the first i characters. An edge is skipped if BPE would merge across its start.
_VITERBI = f"""aggregate(
    places,
    array(cast(struct(0, array(), array()) AS {_PATH_TYPE})),
    (paths, place) -> concat(paths, array(aggregate(place.edges, cast(NULL AS {_PATH_TYPE}), (best, edge) -> CASE
        WHEN best.score >= element_at(paths, -edge.length).score + edge.score THEN best
        WHEN exists(edge.head, right -> exists(element_at(paths, -edge.length).tail, left ->
            {_LEFT.born} < {_RIGHT.dies} AND {_RIGHT.born} < {_LEFT.dies}
            AND get(
                element_at(places, size(paths) - edge.length + int({_RIGHT.length})).ranks,
                int({_LEFT.length} + {_RIGHT.length})
            ) < if({_LEFT.dies} < {_RIGHT.dies}, {_LEFT.peak}, {_RIGHT.peak})
        )) THEN best
        ELSE named_struct(
            'score', element_at(paths, -edge.length).score + edge.score,
            'ids', concat(element_at(paths, -edge.length).ids, array(edge.id)),
            'tail', edge.tail
        )
    END))),
    paths -> element_at(paths, -1).ids
)"""


def _unknown_word_ids(model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    hex_bytes = regexp_extract_all(F.hex("word"), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: lit(model.byte_ids)[conv(byte, 16, 10).cast("int")]
    )


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``word, ids`` for distinct words produced by :meth:`PieceModel.words`. Broadcasts the piece table."""
    table = model.piece_table()
    pieces = words.sparkSession.createDataFrame(table)
    max_length = pc.max(pc.utf8_length(table["text"])).as_py()
    text = expr("substring(word, start + 1, end - start)")
    substrings = (
        words.selectExpr("word", "explode(sequence(1, length(word))) AS end")
        .selectExpr(
            "*", f"explode(sequence(greatest(end - {max_length}, 0), end - 1)) AS start"
        )
        .withColumn("text", text)
    )
    # A word of unknown characters matches no piece, so keep its first substring to avoid dropping the word.
    piece_texts = broadcast(pieces.selectExpr("text", "true AS is_piece"))
    matches = substrings.join(piece_texts, "text", "left").filter("is_piece OR end = 1")
    # All edges ending at the same position are suffixes of the longest one, so they are shuffled as a single row.
    longest_matches = (
        matches.groupBy("word", "end")
        .agg(F.min("start").alias("start"))
        .withColumn("text", text)
    )
    positions = longest_matches.join(broadcast(pieces), "text", "left")
    lattices = positions.groupBy("word").agg(
        expr("sort_array(collect_list(struct(end, edges, ranks))) AS places")
    )
    ids = when(expr("places[0].edges IS NULL"), _unknown_word_ids(model)).otherwise(
        expr(_VITERBI)
    )
    return lattices.select("word", ids.alias("ids"))


def _assign_blocks(docs: DataFrame) -> DataFrame:
    """Return ``bucket, row``. Blocks are assigned by file path and row index, so they are stable across scans."""
    try:
        metadata = docs.metadataColumn("_metadata")
        run_hash = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / ROWS_PER_RUN)
        )
        hashed = docs.select(pack_row(), run_hash.alias("run"))
    except AnalysisException:
        return _assign_blocks(materialize_temp(docs))
    size = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(
        size // MAX_BLOCK_BYTES,
        min(size // MIN_BLOCK_BYTES + 1, shuffle_partitions(docs.sparkSession)),
    )
    return hashed.select(
        pmod("run", lit(num_blocks)).cast("int").alias("bucket"), "row"
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    return df.repartitionById(shuffle_partitions(df.sparkSession), "bucket").groupBy(
        "bucket"
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        order = np.argsort(buckets, kind="stable")
        for indices in np.split(order, run_bounds(buckets[order])[1:-1]):
            rows = batch.select(["row"]).take(indices)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows)
            yield pa.record_batch(
                {"bucket": buckets[indices[:1]], "rows": [sink.getvalue().to_pybytes()]}
            )


def _pack_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        counts = pc.list_value_length(batch["ids"]).to_numpy().astype(np.int16)
        ids = pack_by_bucket(
            buckets.repeat(counts), ids=batch["ids"].flatten().to_numpy()
        )["ids"]
        yield pack_by_bucket(
            buckets, codes=batch["code"].to_numpy(), counts=counts
        ).append_column("ids", ids)


def _read_block(
    compressed: Iterable[pa.Scalar], model: PieceModel
) -> tuple[list[pa.Array], list[pa.ListArray]]:
    """Decompress a block and return its rows in slices, along with the words of each slice's texts."""
    rows = pa.concat_arrays(
        [
            pa.ipc.open_stream(part.as_buffer()).read_next_batch()["row"]
            for part in compressed
        ]
    )
    batches = list(
        slice_batches([pa.record_batch({"row": rows, "text": rows.field("text")})])
    )
    return [batch["row"] for batch in batches], [
        model.words(batch["text"]) for batch in batches
    ]


def _build_vocabulary(block: pa.Table, model: PieceModel) -> pa.Table:
    """Return a block's distinct words, numbered in sorted order so that codes do not depend on row order."""
    words = (
        pa.chunked_array(
            [chunk.values for chunk in _read_block(block["rows"], model)[1]]
        )
        .unique()
        .sort()
    )
    codes = np.arange(len(words), dtype=np.int32)
    return pa.table(
        {
            "bucket": pa.repeat(block["bucket"][0], len(words)),
            "code": codes,
            "word": words,
        }
    )


def _assemble_token_ids(
    block: pa.Table, model: PieceModel, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows with their token ids, assembled from the block's encoded vocabulary."""
    codes, counts, ids = opened(
        block.drop_columns("rows").drop_null(), codes="i4", counts="i2", ids="i4"
    )
    row_chunks, word_chunks = _read_block(block["rows"].drop_null(), model)
    dict_encoded = (
        pa.chunked_array([chunk.values for chunk in word_chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    if len(dict_encoded.dictionary) != len(codes):
        raise RuntimeError("The documents changed while they were being encoded.")
    encoding_indices = np.empty(len(codes), np.int32)
    encoding_indices[pc.sort_indices(dict_encoded.dictionary)] = np.argsort(codes)
    encodings = pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)
    start = 0
    for rows, offsets in zip(
        row_chunks, (chunk.offsets.to_numpy() for chunk in word_chunks)
    ):
        word_tokens = encodings.take(
            encoding_indices[
                dict_encoded.indices[start : start + offsets[-1]].to_numpy()
            ]
        )
        start += offsets[-1]
        doc_tokens = pa.ListArray.from_arrays(
            word_tokens.offsets.take(offsets), word_tokens.values
        )
        matches = (
            pc.equal(model.decode(doc_tokens), rows.field("text"))
            if round_trip
            else pa.nulls(len(rows), pa.bool_())
        )
        yield pa.record_batch({"row": rows, "ids": doc_tokens, "round_trip": matches})


def encode(
    docs: DataFrame, model_file: Location, round_trip: bool = False
) -> DataFrame:
    """Add or replace an ``ids`` column containing the SentencePiece token ids of each row's full ``text``.

    Unknown characters use byte fallback if the model supports it. Null text yields null ids, and empty text yields
    an empty array. A span of more than ``MAX_WORD_CHARS`` characters with no split point is encoded in chunks: it
    decodes exactly, but its pieces may differ at chunk boundaries. The ids depend only on ``text``, so duplicate rows
    get identical results. Empty input returns an empty DataFrame.

    If ``round_trip`` is true, add a ``round_trip`` column indicating whether the ids decode to the original text.
    This check runs during encoding, which is much cheaper than calling :func:`decode` afterwards.
    """
    spark = docs.sparkSession
    model = PieceModel.from_file(model_file)
    broadcast_model = spark.sparkContext.broadcast(model.definition)

    def build_vocab(block: pa.Table) -> pa.Table:
        return _build_vocabulary(block, PieceModel(broadcast_model.value))

    def encode_block(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assemble_token_ids(
            pa.Table.from_batches(block), PieceModel(broadcast_model.value), round_trip
        )

    bucketed = _assign_blocks(docs)
    blocks = bucketed.mapInArrow(_compress, "bucket int, rows binary")
    with working_tables(spark) as workspace:
        vocab = workspace.keep(
            _group_by_block(blocks).applyInArrow(
                build_vocab, "bucket int, code int, word string"
            )
        )
        words = workspace.keep(vocab.select("word").distinct())
        num_partitions = (
            words.agg(F.sum(length("word"))).first()[0] or 0
        ) // WORD_CHARS_PER_TASK + 1
        encoded_words = workspace.keep(
            encode_words(words.repartition(num_partitions, "word"), model)
        )
        encoded_vocab = look_up(vocab, "inner", word=encoded_words).drop("word")
        packed_ids = encoded_vocab.mapInArrow(
            _pack_word_ids, "bucket int, codes binary, counts binary, ids binary"
        )
        packed_ids = workspace.hand_over(packed_ids)

    schema = (
        StructType([bucketed.schema["row"]])
        .add("ids", ArrayType(IntegerType()))
        .add("round_trip", "boolean")
    )
    encoded = _group_by_block(blocks.unionByName(packed_ids, True)).applyInArrow(
        encode_block, schema
    )
    extra_columns = (
        {"round_trip": coalesce("round_trip", lit(True))} if round_trip else {}
    )
    return unpack_rows(
        encoded, ids=when(col("row.text").isNotNull(), col("ids")), **extra_columns
    )


def decode(df: DataFrame, model_file: Location, into: str = "text") -> DataFrame:
    """Decode ``ids`` to text without a shuffle, adding or replacing the column named by ``into``.

    Null ids decode to null, control pieces are omitted, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        PieceModel.from_file(model_file).definition
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for ids in batches:
            model = model or PieceModel(broadcast_model.value)
            yield pa.concat_arrays([model.decode(chunk) for chunk in slice_texts(ids)])

    return df.withColumn(into, arrow_udf(decode_batches, "string")("ids"))
