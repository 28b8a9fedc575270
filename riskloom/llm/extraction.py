"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

Each task pre-aggregates its pages into partial wrappers, and only those are shuffled. They are merged in two stages,
the first salted, so a skewed host with a third of all pages is spread across many tasks.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from riskloom.llm.batches import decoded, slice_batches
from riskloom.llm.corpus import unpack_rows, pack_row
from riskloom.llm.html_tokens import parse_page
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.url_filter import extract_host
from riskloom.llm.wrappers import expression, from_json, merge, build_pattern, to_json
from riskloom.operators.joins import look_up
from riskloom.sources.storage import materialize_temp

MERGE_GROUPS = 1_024
# Maximum number of wrappers a task holds in memory at a time.
WRAPPER_CACHE_SIZE = 512


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=4 << 20):
        wrappers = {}
        for host, html in zip(batch["host"].to_pylist(), decoded(batch["text"])):
            page_pattern = build_pattern(parse_page(html)[0])
            wrappers[host] = (
                merge(wrappers[host], page_pattern)
                if host in wrappers
                else page_pattern
            )
        yield pa.record_batch(
            {"host": list(wrappers), "wrapper": list(map(to_json, wrappers.values()))}
        )


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each host's partial wrappers, streaming them one at a time. The input must be sorted by host."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["host"].to_pylist(), batch["wrapper"])
    )
    by_host = groupby(rows, key=lambda row: row[0])
    merged = (
        (host, reduce(merge, (from_json(payload.as_py()) for _, payload in group)))
        for host, group in by_host
    )
    records = (
        {
            "host": host,
            "pages": wrapper.seen,
            "expression": expression(wrapper),
            "wrapper": to_json(wrapper),
        }
        for host, wrapper in merged
    )
    while chunk := list(islice(records, WRAPPER_CACHE_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per ``url`` host from the ``html`` of its pages.

    Returns ``host, pages, expression, wrapper``, where ``expression`` is the human-readable form and ``wrapper`` is
    the JSON used for extraction.
    """
    html_pages = pages.select(
        extract_host("url").alias("host"), col("html").alias("text")
    ).filter("host != '' AND text != ''")
    wrappers = html_pages.mapInArrow(
        _infer_partial_wrappers, "host string, wrapper string"
    )
    for keys in (
        ["host", pmod(xxhash64("wrapper", spark_partition_id()), lit(MERGE_GROUPS))],
        ["host"],
    ):
        repartitioned = wrappers.select(
            "host", "wrapper", xxhash64(*keys).alias("team")
        ).repartition("team")
        wrappers = repartitioned.sortWithinPartitions("host", "wrapper").mapInArrow(
            _merge_partial_wrappers,
            "host string, pages long, expression string, wrapper string",
        )
    return wrappers


def _extract_main_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    parse_wrapper = lru_cache(WRAPPER_CACHE_SIZE)(from_json)

    def extract_page_text(html: str, wrapper_json: str | None) -> str:
        return extract_main_text(
            html, parse_wrapper(wrapper_json) if wrapper_json else None
        )

    for html, wrappers in batches:
        slices = slice_batches([pa.record_batch({"text": html, "wrapper": wrappers})])
        text_chunks = (
            map(extract_page_text, decoded(batch["text"]), batch["wrapper"].to_pylist())
            for batch in slices
        )
        yield pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in text_chunks])


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the article extracted from each row's full ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by line feeds.
    ``wrappers`` is the output of :func:`infer_wrappers`, and is inferred from ``pages`` by default.

    A null or empty page, or one without an article, produces an empty string. If ``url`` is null or the host has no
    wrapper, one is built from the page alone. Duplicate rows get the same text, and empty input produces empty output.
    """
    wrappers = (
        materialize_temp(infer_wrappers(pages).select("host", "wrapper"))
        if wrappers is None
        else wrappers
    )
    joined = look_up(
        pages.select(pack_row(), extract_host("url").alias("host")),
        host=wrappers.select("host", "wrapper"),
    )
    return unpack_rows(
        joined, text=arrow_udf(_extract_main_texts, "string")("row.html", "wrapper")
    )
