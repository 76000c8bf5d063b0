"""Point-in-time blocklist filtering of captures by fetch time, using built-in Spark functions.

A blocklist entry is a domain, which also matches its subdomains, and an optional path, which also
matches its subpaths: ``example.org`` or ``example.org/forum``. Matching ignores the scheme, user,
port, query and fragment, as well as host case and empty path segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.arrays import let
from daytally.llm.expressions import unique_column_name
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log to SCD Type 2 rows: ``entry``, ``action``, ``valid_from``, ``valid_to``.

    Intervals are half-open, and ``valid_to`` is null for the current one. Repeating an entry with
    the same action does not start a new interval, so daily snapshots can be passed in directly.
    For changes to one entry at the same timestamp, the precedence is block, allow, then remove.
    Rows with a null, no host or an unknown action are ignored.

    Args:
        changes: ``entry``, ``action`` (``block``, ``allow`` or ``remove``) and ``changed_at``.
    """
    priority = F.array_position(F.lit([REMOVE, ALLOW, BLOCK]), F.col("action"))
    entry_window = Window.partitionBy("entry").orderBy("valid_from")
    labels = _host_labels(F.col("entry"))
    segments = _path_segments(F.col("entry"))
    return (
        changes.filter(
            (priority > 0) & F.col("changed_at").isNotNull() & (F.size(labels) > 0)
        )
        .groupBy(
            _format_entry(labels, segments).alias("entry"),
            F.size(labels).alias("n_labels"),
            F.size(segments).alias("n_segments"),
            F.col("changed_at").alias("valid_from"),
        )
        .agg(F.max_by("action", priority).alias("action"))
        .withColumn(
            "is_repeat", F.lag("action").over(entry_window).eqNullSafe(F.col("action"))
        )
        .filter("NOT is_repeat")
        .withColumn("valid_to", F.lead("valid_from").over(entry_window))
        .filter(F.col("action") != REMOVE)
        .drop("is_repeat")
    )


def flag_blocked_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching ``entry`` with its ``valid_from`` and ``valid_to``.

    Among the entries that are active at ``fetched_at`` and match ``url``, the longest domain takes
    precedence, then the longest path, so an allowed path overrides a blocked domain. A capture with
    no matching entry, no usable URL or no timestamp is not blocked. Every input row is returned
    once, including duplicates, and all columns are preserved unless these four overwrite them.
    An empty blocklist blocks nothing, empty input yields no rows, and URLs may be any length.
    """
    intervals = materialize(build_validity_intervals(changes), "intervals")
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    entries = _covering_entries(F.col("url"), max_labels or 1, max_segments or 0)
    candidates = captures.select("url", "fetched_at", F.explode(entries).alias("entry"))

    is_active = F.expr(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    by_precedence = F.struct(
        "n_labels", "n_segments", "entry", "action", "valid_from", "valid_to"
    )
    key_col = unique_column_name(captures, "capture")
    match_col = unique_column_name(captures, "deciding")
    best_matches = (
        lookup_join(candidates, intervals, ["entry"], "inner", condition=is_active)
        .groupBy(F.struct("url", "fetched_at").alias(key_col))
        .agg(F.max(by_precedence).alias(match_col))
    )
    # Null-safe equality gives each side its own shuffle, so a skewed URL's partition can be split.
    join_condition = F.struct("url", "fetched_at").eqNullSafe(F.col(key_col))
    return (
        captures.join(best_matches, join_condition, "left")
        .withColumn("blocked", F.col(match_col)["action"].eqNullSafe(BLOCK))
        .withColumns(
            {
                name: F.col(match_col)[name]
                for name in ("entry", "valid_from", "valid_to")
            }
        )
        .drop(key_col, match_col)
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host, normalized as it is for blocklist matching."""
    return F.array_join(_host_labels(url), ".")


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_entries(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every entry that could match a URL, up to the blocklist's maximum depth."""

    def build_entries(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        domain_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_domain_entries(depth: Column) -> Column:
            domain = F.slice(labels, -depth, depth)
            return F.transform(
                path_depths, lambda n: _format_entry(domain, F.slice(segments, 1, n))
            )

        return F.when(
            F.size(labels) > 0,
            F.flatten(F.transform(domain_depths, build_domain_entries)),
        )

    url_parts = F.struct(
        _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
    )
    return let(url_parts, build_entries)
