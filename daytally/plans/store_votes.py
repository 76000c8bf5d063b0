"""Infer each platform name's store number by plurality vote of the sales referencing its orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.money import fill_zero
from daytally.operators.columns import all_not_null
from daytally.operators.joins import flag_membership, lookup_join, semi_join, anti_join
from daytally.operators.totals import merge_partial_totals
from daytally.scratch import materialize
from daytally.sources.typed import filter_numbered_names

# An order id shared by more names than this is treated as a placeholder, such as a system default.
_MAX_NAMES_PER_ID = 8
_VOTE_KEYS = ("store_name", "inferred_store")


def infer_store_mapping(
    pos_orders: DataFrame, orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the store with the most votes for each name, and whether the registry agrees."""
    reference_counts = (
        pos_orders.filter(F.col("is_sale") & F.col("store").isNotNull())
        .groupBy(
            F.col("comment_ref").alias("order_id"),
            F.col("store").alias("inferred_store"),
        )
        .agg(F.count("*").alias("votes"))
    )
    order_names = orders.select("order_id", "store_name")
    order_names = materialize(
        order_names.filter(all_not_null(order_names.columns)).distinct(), "names"
    )
    placeholder_ids = (
        order_names.groupBy("order_id")
        .count()
        .filter(F.col("count") > _MAX_NAMES_PER_ID)
    )
    if placeholder_ids.isEmpty():
        top_stores = _select_top_store(
            _count_votes(reference_counts, order_names, "store_name"), "store_name"
        )
    else:
        top_stores = _select_top_store_with_placeholder_ids(
            materialize(reference_counts, "citations"), order_names, placeholder_ids
        )

    registry_entries = filter_numbered_names(registry).distinct().toDF(*_VOTE_KEYS)
    registry_counts = registry_entries.groupBy("store_name").agg(
        F.count("*").alias("n_listed")
    )
    flagged = flag_membership(top_stores, registry_entries, _VOTE_KEYS, "is_listed")
    status = (
        F.when(F.col("n_listed").isNull(), "unmapped")
        .when(~F.col("is_listed"), "conflict")
        .when(F.col("n_listed") == 1, "agrees")
        .otherwise("ambiguous")
    )
    return lookup_join(flagged, registry_counts, ["store_name"]).select(
        *_VOTE_KEYS, "votes", "total_votes", status.alias("registry_status")
    )


def _count_votes(
    reference_counts: DataFrame, order_groups: DataFrame, group_key: str
) -> DataFrame:
    """Join references to ``order_groups`` on order id and sum the votes per group and store."""
    votes = lookup_join(reference_counts, order_groups, ["order_id"], "inner").drop(
        "order_id"
    )
    return merge_partial_totals(votes, [group_key, "inferred_store"])


def _select_top_store(
    votes: DataFrame, group_key: str, summed: str = "votes"
) -> DataFrame:
    most_votes_first = F.struct(-F.col("votes"), "inferred_store")
    return votes.groupBy(group_key).agg(
        F.min_by("inferred_store", most_votes_first).alias("inferred_store"),
        F.max("votes").alias("votes"),
        F.sum(summed).alias("total_votes"),
    )


def _select_top_store_with_placeholder_ids(
    reference_counts: DataFrame, order_names: DataFrame, placeholder_ids: DataFrame
) -> DataFrame:
    """Select the top store per name, avoiding a store-by-name join explosion on placeholder ids.

    Names with the same set of placeholder ids get the same votes from them, so those votes are
    counted once per set. A name's top store is then either the top store for its set or a store
    that references one of its real ids.
    """
    placeholder_rows = semi_join(order_names, placeholder_ids, ["order_id"])
    # Identify each name's set of placeholder ids by a 128-bit hash, so the set is never collected.
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(salt), "order_id")).alias(salt)
        for salt in ("a", "b")
    )
    set_hashes = placeholder_rows.groupBy("store_name").agg(
        F.struct(*hash_parts).alias("fillers")
    )
    set_hashes = materialize(set_hashes, "fillers")
    representatives = set_hashes.groupBy("fillers").agg(
        F.min("store_name").alias("store_name")
    )
    set_members = lookup_join(
        placeholder_rows, representatives, ["store_name"], "inner"
    ).drop("store_name")
    shared_votes = materialize(
        _count_votes(reference_counts, set_members, "fillers"), "shared-votes"
    )
    top_shared_stores = lookup_join(
        set_hashes, _select_top_store(shared_votes, "fillers"), ["fillers"], "inner"
    )

    real_id_votes = _count_votes(
        reference_counts,
        anti_join(order_names, placeholder_ids, ["order_id"]),
        "store_name",
    )
    partial_votes = real_id_votes.select(*_VOTE_KEYS, "votes", "votes").union(
        top_shared_stores.select(*_VOTE_KEYS, F.lit(0), "total_votes")
    )
    candidates = merge_partial_totals(
        partial_votes.toDF(*_VOTE_KEYS, "own_votes", "counted"), _VOTE_KEYS
    )
    candidates = lookup_join(candidates, set_hashes, ["store_name"])
    candidates = lookup_join(candidates, shared_votes, ["fillers", "inferred_store"])
    all_votes = candidates.withColumn("votes", F.col("own_votes") + fill_zero("votes"))
    return _select_top_store(all_votes, "store_name", summed="counted")
