"""Point-in-time URL filtering against blocklists and allowlists, using only DataFrame operations.

A list is a change log of entries: ``list_name, pattern, action, listed_at`` and optionally ``expires_at``. A pattern
is a domain, which also matches its subdomains, with an optional prefix of path segments. The action is ``block``,
``allow`` or ``remove``. An entry is valid until the list's next entry for that pattern or until it expires, and each
capture is classified by the entries valid at its fetch time. Timestamps are wall-clock values.

Each pattern's history is partitioned by time period, so a hot host is never sorted in a single task. A capture is
joined only to the latest preceding entry per list and pattern.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    last,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from riskloom.functions.clock import DAY, HOUR, to_micros
from riskloom.functions.exact import integer_divide
from riskloom.llm.corpus import unpack_rows, pack_row, working_tables
from riskloom.operators.joins import look_up
from riskloom.sources.storage import materialize_temp

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Histories are partitioned by hour, and the hourly summaries by week.
PERIODS = (HOUR, 7 * DAY)

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_HISTORY_KEYS = ("list_name", "pattern")


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or surrounding dots, or null if it has no host."""
    return nullif(btrim(lower(regexp_extract(url, _URL, 1)), lit(".")), lit(""))


def _extract_path_segments(url: Column | str) -> Column:
    return array_remove(split(regexp_extract(url, _URL, 2), "/"), "")


def _build_pattern(host: Column, segments: Column) -> Column:
    return when(host.isNotNull(), concat_ws("/", host, segments))


def _pattern_depths(pattern_col: str) -> tuple[Column, Column]:
    return size(split(extract_host(pattern_col), r"\.")), size(
        _extract_path_segments(pattern_col)
    )


def _explode_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per ``capture`` and matching ``pattern``, within the host label and path segment limits."""
    parsed_df = captures.select(
        "capture",
        split(extract_host("capture.url"), r"\.").alias("labels"),
        _extract_path_segments("capture.url").alias("segments"),
    ).filter("labels IS NOT NULL")
    exploded_df = parsed_df.selectExpr(
        "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
    ).selectExpr(
        "*",
        f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
    )
    domain = array_join(F.slice("labels", -col("n_labels"), "n_labels"), ".")
    return exploded_df.select(
        "capture",
        _build_pattern(domain, F.slice("segments", 1, "n_segments")).alias("pattern"),
    )


def _add_nearest_value(
    df: DataFrame, value_col: str, look_back: bool, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Add ``nearest``: the previous (if ``look_back``) or next non-null ``value_col`` by ``at``, per list and pattern.

    A row with a null value also matches a value at the same timestamp. Values carried across period boundaries
    are computed recursively, on one summary row per period.
    """
    sort_order, boundary_agg = (asc, F.max) if look_back else (desc, F.min)
    partition_cols = (
        [*_HISTORY_KEYS, f"period_{len(periods)}"] if periods else _HISTORY_KEYS
    )
    window_spec = Window.partitionBy(*partition_cols).orderBy(
        sort_order("at"), col(value_col).isNull()
    )
    nearest = last(value_col, ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    if not periods:
        return df.withColumn("nearest", nearest)
    bucketed_df = df.withColumn(
        partition_cols[-1], integer_divide(to_micros("at"), periods[0])
    )
    summary_df = bucketed_df.groupBy(partition_cols).agg(
        *[boundary_agg(name).alias(name) for name in sorted({"at", value_col})]
    )
    carryover_df = _add_nearest_value(
        summary_df, value_col, look_back, periods[1:]
    ).selectExpr(*partition_cols, "nearest AS inherited")
    return bucketed_df.join(carryover_df, partition_cols).select(
        *df.columns, coalesce(nearest, "inherited").alias("nearest")
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval as ``list_name, pattern, action, valid_from, valid_to``.

    A null ``valid_to`` is open-ended. Entries without a host, a timestamp or a known action are ignored, and a null
    list name is treated as empty. Entries with the same list, pattern and timestamp are deduplicated, preferring
    the stricter action and then the later expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    cleaned_df = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(
            extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        col("listed_at").cast("timestamp_ntz").alias("at"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strictness"),
            expiry.isNull().alias("lasting"),
            expiry.cast("timestamp_ntz").alias("expires_at"),
            "action",
        ).alias("entry"),
    ).filter("pattern IS NOT NULL AND at IS NOT NULL AND entry.strictness > 0")
    changes_df = materialize_temp(
        cleaned_df.groupBy(*_HISTORY_KEYS, "at").agg(F.max("entry").alias("entry"))
    )
    return (
        _add_nearest_value(changes_df, "at", look_back=False)
        .selectExpr(
            *_HISTORY_KEYS,
            "entry.action",
            "at AS valid_from",
            "least(nearest, entry.expires_at) AS valid_to",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def _join_entries_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``question`` (pattern, timestamp) to its highest-precedence entry and active entry count."""
    pattern_lists_df = intervals.select("pattern", "list_name").distinct()
    probes_df = look_up(
        lookups.select("question.*").distinct(), "inner", pattern=pattern_lists_df
    )
    entries_df = intervals.selectExpr(
        *_HISTORY_KEYS,
        "valid_from AS at",
        "struct(valid_from, valid_to, action) AS entry",
    )
    timeline_df = _add_nearest_value(
        materialize_temp(entries_df.unionByName(probes_df, True)),
        "entry",
        look_back=True,
    )
    active_df = timeline_df.filter(
        "entry IS NULL AND nearest IS NOT NULL AND coalesce(at < nearest.valid_to, true)"
    )
    ranked_entry = struct(
        *_pattern_depths("pattern"),
        expr("nearest.action = 'block' AS blocked"),
        *_HISTORY_KEYS,
        "nearest.*",
    )
    return active_df.groupBy(struct("pattern", "at").alias("question")).agg(
        F.max(ranked_entry).alias("ruling"), count("*").alias("active_entries")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify every row of ``captures`` by matching its ``url`` against the list entries valid at ``fetched_at``.

    ``active_entries`` counts the matching entries. Precedence goes to the longest domain, then the longest path,
    then a block, then the last list by name. The top entry supplies ``blocked``, ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``. These overwrite any columns of the same names.

    A capture with no host or timestamp matches nothing and is not blocked, and empty lists block nothing. Duplicate
    captures are all classified, URLs may have any length, and empty input returns an empty result.
    """
    capture_key = struct(
        "url", col("fetched_at").cast("timestamp_ntz").alias("at")
    ).alias("capture")
    with working_tables(captures.sparkSession) as workspace:
        intervals_df = workspace.keep(build_validity_intervals(entries))
        max_labels, max_segments = intervals_df.agg(
            *map(F.max, _pattern_depths("pattern"))
        ).first()
        candidates_df = _explode_candidate_patterns(
            captures.select(capture_key).distinct(), max_labels or 1, max_segments or 0
        )
        listed_df = look_up(
            candidates_df,
            "left_semi",
            pattern=intervals_df.select("pattern").distinct(),
        )
        lookups_df = workspace.keep(
            listed_df.selectExpr("capture", "struct(pattern, capture.at) AS question")
        )
        matched_df = look_up(
            lookups_df, "inner", question=_join_entries_as_of(lookups_df, intervals_df)
        )
        agg_exprs = F.max("ruling").alias("ruling"), F.sum("active_entries").alias(
            "active_entries"
        )
        decisions_df = workspace.hand_over(
            matched_df.groupBy("capture").agg(*agg_exprs)
        )
    return unpack_rows(
        look_up(captures.select(capture_key, pack_row()), capture=decisions_df),
        blocked=coalesce("ruling.blocked", lit(False)),
        active_entries=coalesce("active_entries", lit(0)),
        **{
            name: col("ruling")[name]
            for name in (*_HISTORY_KEYS, "valid_from", "valid_to")
        },
    )
