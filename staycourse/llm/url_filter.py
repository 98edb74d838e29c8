"""Filter captures against the blocklist entries in effect at fetch time.

The blocklist is a changelog with columns ``pattern``, ``action``, ``category``, ``listed_at`` and
``expires_at``. A pattern is a domain with an optional path, and also matches all subdomains and
subpaths. The action is ``block``, ``allow`` or ``remove``. An entry is valid from ``listed_at``
until it expires or is superseded by the next entry for the same pattern.

Only DataFrame functions are used. The interval computation and as-of join are range-partitioned by
(pattern, time) to avoid skew from frequently fetched hosts or frequently updated patterns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    last,
    least,
    lit,
    lower,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
)

from staycourse.llm.frames import alias_extra_columns, select_exact
from staycourse.operators.ordering import (
    with_range_partition_id,
    last_per_group,
    join_partition_offsets,
    with_previous,
)
from staycourse.storage import ScratchDir, materialize

# Listed in ascending precedence, used to break ties between entries.
ACTIONS = ("remove", "allow", "block")
DECISION_COLUMNS = ("blocked", "pattern", "category", "valid_from", "valid_to")

# Optional scheme and user, then the host as group 1, an optional port, and the path as group 2.
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)


def _host_labels(url_col: str) -> Column:
    """Extract a URL's lowercase host labels, dropping the scheme, user, port and empty labels."""
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    """Extract a URL's non-empty path segments, preserving case and dropping query and fragment."""
    return array_remove(split(rtrim(regexp_extract(url_col, _URL_PATTERN, 2)), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute ``[valid_from, valid_to)`` block and allow intervals per normalised ``pattern``.

    ``valid_to`` is null for open-ended intervals. A pattern's intervals never overlap. Entries
    without a host, a listing time or a known action are ignored. Ties on listing time are broken
    by action (block over allow over remove), then by latest expiry.
    """
    df = select_exact(
        entries, "pattern", "action", "category", "listed_at", "expires_at"
    )
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    parsed = df.select(
        _build_pattern(labels, segments).alias("pattern"),
        size(labels).alias("labels"),
        size(segments).alias("segments"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
        col("expires_at").isNull().alias("is_lasting"),
        "action",
        "category",
    ).filter("labels > 0 AND strength > 0 AND valid_from IS NOT NULL")
    precedence = ["strength", "is_lasting", "expires_at", "category"]
    changes = last_per_group(parsed, ["pattern", "valid_from"], precedence)
    # In descending time order, the previous row is the entry that supersedes this one.
    with_recency = changes.withColumn("recency", -unix_micros("valid_from"))
    with_next = with_previous(with_recency, ["pattern"], ["recency"], ["valid_from"])
    intervals = with_next.withColumn(
        "valid_to", least("previous.valid_from", "expires_at")
    )
    return intervals.filter(
        "action != 'remove' AND coalesce(valid_from < valid_to, true)"
    ).select(
        "pattern", "labels", "segments", "action", "category", "valid_from", "valid_to"
    )


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Build all patterns matching a row's ``labels`` and ``segments``, up to the given lengths."""
    labels = col("labels")
    segments = col("segments")
    lengths = sequence(lit(1), least(size(labels), lit(max_labels)))
    depths = sequence(lit(0), least(size(segments), lit(max_segments)))

    def build_domain_patterns(length: Column) -> Column:
        domain = F.slice(labels, -length, length)
        return transform(
            depths, lambda depth: _build_pattern(domain, F.slice(segments, 1, depth))
        )

    return flatten(transform(lengths, build_domain_patterns))


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the interval for its ``pattern`` that contains ``at``, as ``entry``.

    Both sides are unioned and sorted, and the latest interval is forward-filled. This needs one
    sort, whereas a range join would compare every capture of a host with the host's full history.
    """
    entry = struct(
        "pattern", "valid_from", *intervals.drop("pattern", "valid_from").columns
    )
    starts = intervals.select(
        "pattern", col("valid_from").alias("at"), entry.alias("entry")
    )
    # Interval rows have a null URL, so they sort before probe rows with the same timestamp.
    order = ["at", "url"]
    merged = with_range_partition_id(
        starts.unionByName(probes, allowMissingColumns=True), ["pattern"], order
    )

    # Carry the last interval across partitions. This global window sees one row per partition.
    last_entries = merged.groupBy("_slice").agg(F.max("entry").alias("entry"))
    prior_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    preceding = last_entries.select(
        "_slice", F.max("entry").over(prior_window).alias("carried")
    )
    carried = preceding.select(
        struct("_slice", "carried.pattern").alias("_piece"), "carried"
    )

    local_window = Window.partitionBy("_slice", "pattern").orderBy(order)
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    latest = coalesce(last("entry", ignorenulls=True).over(running_window), "carried")
    matched = join_partition_offsets(merged, ["pattern"], carried).withColumn(
        "entry", latest
    )
    is_active = (
        "url IS NOT NULL AND entry IS NOT NULL AND coalesce(at < entry.valid_to, true)"
    )
    return matched.filter(is_active).select(*probes.columns, "entry")


def _most_specific_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active ``entry`` for each (``url``, ``at``) pair with a match."""
    with ScratchDir(entries.sparkSession) as scratch:
        intervals = scratch.table(validity_intervals(entries))
        max_labels, max_segments = intervals.agg(
            F.max("labels"), F.max("segments")
        ).first()
        url_parts = {"labels": _host_labels("url"), "segments": _path_segments("url")}
        parsed = (
            fetches.dropna()
            .distinct()
            .withColumns(url_parts)
            .filter("size(labels) > 0")
        )
        patterns = explode(_candidate_patterns(max_labels or 1, max_segments or 0))
        matched = _as_of_join(
            parsed.select("url", "at", patterns.alias("pattern")), intervals
        )
        best_matches = last_per_group(
            matched, ["url", "at"], ["entry.labels", "entry.segments"]
        )
        return materialize(best_matches.drop("pattern"), "url-verdicts")


def _with_matching_entry(df: DataFrame, entries: DataFrame) -> DataFrame:
    timestamped = df.withColumn("at", col("fetched_at").cast("timestamp"))
    best_matches = _most_specific_entries(timestamped.select("url", "at"), entries)
    joined = timestamped.join(best_matches, ["url", "at"], "left")
    return joined.withColumn("blocked", expr("entry.action <=> 'block'"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``DECISION_COLUMNS`` to each capture, based on its ``url`` and ``fetched_at``.

    Existing columns with those names are replaced. The longest domain match takes precedence, then
    the longest path. Captures with no matching entry, no host or no timestamp are not ``blocked``
    and have nulls in the other four columns. Duplicate rows are preserved.
    """
    df = alias_extra_columns(captures, "url", "fetched_at")
    name_map = {
        new: old
        for new, old in zip(df.columns, captures.columns)
        if old not in DECISION_COLUMNS
    }
    entry_cols = (f"entry.{name}" for name in DECISION_COLUMNS[1:])
    decisions = _with_matching_entry(df, entries).select(
        *name_map, "blocked", *entry_cols
    )
    return decisions.toDF(*name_map.values(), *DECISION_COLUMNS)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving all input columns."""
    df = alias_extra_columns(captures, "url", "fetched_at")
    allowed = _with_matching_entry(df, entries).filter("NOT blocked")
    return allowed.select(df.columns).toDF(*captures.columns)
