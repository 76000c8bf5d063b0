"""Store registry maintenance: unmapped names, suggested matches and store identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.columns import all_not_null, union_by_name
from daytally.operators.components import find_component_roots
from daytally.operators.joins import lookup_join, anti_join
from daytally.operators.similarity import with_closest_name
from daytally.sources.typed import filter_numbered_names


def unmapped_names(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """List names with no store number, registry names for comparison, and registry duplicates."""
    unmapped = _count_unmapped_names(orders, registry)
    registry_counts = (
        registry.filter(F.col("store_name").isNotNull()).groupBy("store_name").count()
    )
    names_by_kind = {
        "unmapped": unmapped,
        "registry": registry_counts.filter(unmapped.exists()),
        "duplicate": registry_counts.filter(F.col("count") > 1),
    }
    return union_by_name(
        names.select(F.lit(kind), "store_name", "count").toDF("kind", "name", "n_rows")
        for kind, names in names_by_kind.items()
    )


def _count_unmapped_names(orders: DataFrame, registry: DataFrame) -> DataFrame:
    counts = orders.groupBy("store_name").count()
    return anti_join(counts, filter_numbered_names(registry), ["store_name"])


def unmapped_orders(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Return orders excluded from the audit because they have no store number, with the cause."""
    store_counts = registry.groupBy("store_name").agg(
        F.count("store").alias("n_numbers")
    )
    cause = (
        F.when(F.col("store_name").isNull(), "no_name")
        .when(F.col("n_numbers").isNull(), "unknown_name")
        .when(F.col("n_numbers") == 0, "no_number")
    )
    classified = lookup_join(orders, store_counts, ["store_name"]).withColumn(
        "cause", cause
    )
    return classified.filter(F.col("cause").isNotNull()).select(
        "row_id", "store_name", "order_id", "business_date", "status", "amount", "cause"
    )


def suggest_registry_names(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Suggest the closest registry name for each unmapped name.

    Names are compared after normalization, with a maximum edit distance of two.
    """
    unmapped = _count_unmapped_names(orders, registry).filter(
        F.col("store_name").isNotNull()
    )
    entries = registry.filter(all_not_null(["store_name", "store"]))
    suggestions = with_closest_name(
        unmapped, entries, "store_name", F.struct("row_id", "store_name", "store")
    )
    return suggestions.select(
        "store_name",
        F.col("count").alias("n_orders"),
        F.col("closest.store_name").alias("suggested_name"),
        F.col("closest.store").alias("suggested_store"),
        "distance",
    )


def build_identity_groups(registry: DataFrame) -> DataFrame:
    """Group stores linked by shared names into connected components, keyed by smallest number."""
    entries = registry.filter(F.col("store").isNotNull()).select("store_name", "store")
    min_stores = entries.groupBy("store_name").agg(F.min("store").alias("first_store"))
    edges = lookup_join(entries, min_stores, ["store_name"], "inner").drop("store_name")
    roots = find_component_roots(edges).withColumnRenamed("node", "store")
    grouped = lookup_join(entries, roots, ["store"]).withColumn(
        "group_store", F.coalesce("root", "store")
    )
    group_sizes = grouped.groupBy("group_store").agg(
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("store_name").alias("n_names"),
    )
    return lookup_join(
        grouped.select("store", "group_store").distinct(), group_sizes, ["group_store"]
    )
