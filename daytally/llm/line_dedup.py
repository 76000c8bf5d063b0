"""Per-site boilerplate line removal, using only built-in Spark functions.

A line is boilerplate on a site if more than ``ratio`` of that site's pages contain it, and at
least ``min_pages`` do. The same line is kept on sites where it is rare.

Lines are split on line feeds and trimmed before comparison; blank lines are always kept. Every row
counts as a page, including duplicates and rows with a null id or text. Rows with a null site are
treated as one site. A line exactly at the ratio is kept. Pages are never truncated, other columns
pass through regardless of their names, and empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.arrays import let
from daytally.llm.expressions import unique_column_name
from daytally.operators.columns import as_column
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import broadcast_if_small
from daytally.scratch import materialize

# Broadcast limit on boilerplate lines across all sites: at most 16 MB including site keys.
_MOST_BROADCAST_LINES = 1_000_000
# The broadcast path scans a site's whole list for each line, so longer lists fall back to a join.
_MAX_LINES_PER_SITE = 1_024


def boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Return each boilerplate line's ``site_key``, ``line_key``, ``pages`` and ``site_pages``.

    Only 64-bit keys are shuffled, after map-side partial aggregation.
    """
    site_key = _site_key(site).alias("site_key")
    site_pages = docs.groupBy(site_key).agg(F.count("*").alias("site_pages"))
    line_pages = (
        docs.select(
            site_key, F.explode(F.array_distinct(_line_hashes())).alias("line_key")
        )
        .filter("line_key IS NOT NULL")
        .groupBy("site_key", "line_key")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    page_counts = lookup_join(line_pages, site_pages, ["site_key"], "inner")
    return page_counts.filter(F.col("pages") / F.col("site_pages") > ratio)


def drop_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
    count_column: str = "n_lines_dropped",
) -> DataFrame:
    """Remove boilerplate from each row's ``text`` and add the number of lines dropped.

    The remaining lines keep their order and content. A null text stays null, and a page with only
    boilerplate becomes empty. Texts are shuffled only if the boilerplate line counts exceed the
    broadcast limits; the result is the same either way.
    """
    repeated = boilerplate(docs, site, ratio, min_pages).select("site_key", "line_key")
    repeated = materialize(repeated, "boilerplate")
    locate = _locate_by_broadcast if _can_broadcast_lines(repeated) else _locate_by_join
    positions = unique_column_name(docs, f"{count_column}_at")
    n_dropped = F.coalesce(F.array_size(positions), F.lit(0)).cast("long")

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    text = F.when(n_dropped > 0, let(F.split("text", "\n"), rebuild_text)).otherwise(
        F.col("text")
    )
    with_positions = locate(docs, _site_key(site), repeated, positions)
    return with_positions.withColumns({"text": text, count_column: n_dropped}).drop(
        positions
    )


def _can_broadcast_lines(repeated: DataFrame) -> bool:
    site_counts = repeated.groupBy("site_key").count()
    n_lines, max_site_lines = (
        site_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    return n_lines <= _MOST_BROADCAST_LINES and max_site_lines <= _MAX_LINES_PER_SITE


def _locate_by_broadcast(
    docs: DataFrame, site_key: Column, repeated: DataFrame, positions: str
) -> DataFrame:
    """Add the ``positions`` of each page's boilerplate by broadcasting each site's line keys."""
    site_column = unique_column_name(docs, "site_key")
    keys_column = unique_column_name(docs, "listed")
    keys_by_site = (
        repeated.groupBy("site_key")
        .agg(F.collect_list("line_key"))
        .toDF(site_column, keys_column)
    )
    matches = F.transform(
        _line_hashes(), lambda key, i: F.when(F.array_contains(keys_column, key), i)
    )
    return (
        docs.join(F.broadcast(keys_by_site), site_key == F.col(site_column), "left")
        .withColumn(positions, F.array_compact(matches))
        .drop(site_column, keys_column)
    )


def _locate_by_join(
    docs: DataFrame, site_key: Column, repeated: DataFrame, positions: str
) -> DataFrame:
    """Add the ``positions`` of boilerplate of any size by joining on line keys, then page keys."""
    # The id avoids skew from identical pages; the hash distinguishes rows that share an id.
    page_key = F.struct(F.col("doc_id"), F.xxhash64(site_key, "text").alias("content"))
    lines = docs.select(
        page_key.alias("page"), site_key.alias("site_key"), "text"
    ).select(
        "page", "site_key", F.posexplode(_line_hashes()).alias("position", "line_key")
    )
    page_column = unique_column_name(docs, "page")
    matches = (
        lookup_join(lines, broadcast_if_small(repeated), repeated.columns, "left_semi")
        .groupBy(F.col("page").alias(page_column))
        .agg(F.collect_set("position").alias(positions))
    )
    return docs.join(matches, page_key == F.col(page_column), "left").drop(page_column)


def _site_key(site: Column | str) -> Column:
    return F.xxhash64(as_column(site))


def _line_hashes() -> Column:
    """Hash each trimmed line of ``text``, returning null for blank lines."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
