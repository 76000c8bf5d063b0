"""Unsupervised probabilistic record linkage between tickets and platform orders.

Matching alternates with parameter estimation. Matches on equal amounts estimate each store's delay
in ringing up an order. After correcting for that delay, tickets are matched again, first on equal
amounts and then on time alone, which gives the store's typical price gaps. Each link is then scored
as in the Fellegi-Sunter model: the likelihood of its delay and price gap among true matches at that
store is compared with the likelihood of a ticket of that amount occurring at that time by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.closest import match_closest, with_partner_amount
from daytally.operators.joins import lookup_join
from daytally.plans.matching import union_timed_amounts
from daytally.rules import RING_UP_WINDOW
from daytally.scratch import materialize

_SECONDS_PER_HOUR = 3600
# Prior for stores with little data: a pseudo-count of links and the spread of their delays.
_PRIOR_LINKS = 5
_PRIOR_SPREAD_SECONDS = 300
# Smoothing term: the share of true links assumed for a price gap never observed at the store.
_UNSEEN_GAP_SHARE = 0.002
_MIN_SPREAD_SECONDS = 30


def link_tickets(
    tickets: DataFrame,
    orders: DataFrame,
    tolerance_seconds: int = RING_UP_WINDOW.late_seconds,
) -> DataFrame:
    """Return one row per link, with its ``probability`` and its store's usual delay and price gap.

    Links are one-to-one. ``usual_price_gap`` is the most frequent non-zero amount difference among
    the store's links, or null if no such difference occurs more than once.
    """
    records = materialize(union_timed_amounts(tickets, orders), "rows")
    delays = materialize(_estimate_delays(records, tolerance_seconds), "delays")
    links = materialize(
        _link_by_expected_time(records, delays, tolerance_seconds), "links"
    )
    return _score_links(
        lookup_join(links, delays, ["store"]), links, records.filter("is_pos")
    ).select(
        "store",
        "pos_row_id",
        "platform_row_id",
        (F.col("surprise") + F.col("usual_delay_seconds")).alias("lag_seconds"),
        "difference",
        "usual_delay_seconds",
        "usual_price_gap",
        "probability",
    )


def _estimate_delays(records: DataFrame, reach: int) -> DataFrame:
    """Estimate each store's median delay and the scale of a Laplace distribution around it."""
    lag = F.col("second") - F.col("partner_second")
    quartiles = F.percentile_approx(lag, [0.25, 0.5, 0.75])
    n_links = F.count(lag)
    sample_spread = money.fill_zero((quartiles[2] - quartiles[0]) / F.log(F.lit(4.0)))
    sample_weight = n_links / (n_links + _PRIOR_LINKS)
    spread = sample_weight * sample_spread + (1 - sample_weight) * _PRIOR_SPREAD_SECONDS
    return (
        match_closest(records, ["store", "amount"], reach)
        .filter("is_pos")
        .groupBy("store")
        .agg(
            money.fill_zero(quartiles[1]).alias("usual_delay_seconds"),
            F.greatest(spread, F.lit(_MIN_SPREAD_SECONDS)).alias("spread"),
        )
    )


def _link_by_expected_time(
    records: DataFrame, delays: DataFrame, reach: int
) -> DataFrame:
    """Link on delay-adjusted time. ``surprise`` is the residual: lag minus the usual delay."""
    is_pos = F.col("is_pos")
    is_linked = F.col("partner_id").isNotNull()
    adjusted_time = F.col("second") - F.when(
        is_pos, F.col("usual_delay_seconds")
    ).otherwise(0)
    aligned = lookup_join(records, delays, ["store"]).withColumn(
        "second", adjusted_time
    )
    amount_matches = match_closest(
        aligned.select(*records.columns), ["store", "amount"], reach
    )
    amount_matches = materialize(amount_matches, "by-amount")
    unlinked_sales = amount_matches.filter(~is_linked & (F.col("amount") > 0)).select(
        *records.columns
    )
    time_matches = match_closest(unlinked_sales, ["store"], reach)

    linked = amount_matches.unionByName(time_matches).filter(is_pos & is_linked)
    return with_partner_amount(linked, records).select(
        "store",
        F.col("row_id").alias("pos_row_id"),
        F.col("partner_id").alias("platform_row_id"),
        "amount",
        "second",
        (F.col("second") - F.col("partner_second")).alias("surprise"),
        money.amount_difference("amount", "partner_amount").alias("difference"),
        F.round(F.try_divide("amount", "partner_amount").cast("double"), 2).alias(
            "ratio"
        ),
    )


def _score_links(df: DataFrame, links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``probability`` and ``usual_price_gap``.

    Match frequencies are estimated from the links, and chance frequencies from all tickets.
    """
    ticket_time = F.col("second") + F.col("usual_delay_seconds")
    df = df.withColumn("hour", F.floor(ticket_time / _SECONDS_PER_HOUR))
    tickets = tickets.withColumn("hour", F.floor(F.col("second") / _SECONDS_PER_HOUR))
    count_specs = {
        "n_store": (links, ["store"]),
        "n_difference": (links, ["store", "difference"]),
        "n_ratio": (links, ["store", "ratio"]),
        "n_hour": (tickets, ["store", "hour"]),
        "n_amount": (tickets, ["amount"]),
    }
    counts = {}
    for name, (source, keys) in count_specs.items():
        counts[name] = source.groupBy(*keys).agg(F.count("*").alias(name))
        df = lookup_join(df, counts[name], keys)
    usual_gaps = (
        counts["n_difference"]
        .filter("difference != 0 AND n_difference > 1")
        .groupBy("store")
        .agg(
            F.max(F.struct("n_difference", "difference"))["difference"].alias(
                "usual_price_gap"
            )
        )
    )

    match_likelihood = (
        _laplace_density(F.col("surprise"), F.col("spread")) * _price_gap_share()
    )
    chance_likelihood = (
        F.col("n_hour")
        / _SECONDS_PER_HOUR
        * F.col("n_amount")
        / tickets.groupBy().count().scalar()
    )
    return lookup_join(df, usual_gaps, ["store"]).withColumn(
        "probability", match_likelihood / (match_likelihood + chance_likelihood)
    )


def _laplace_density(distance: Column, scale: Column) -> Column:
    return F.exp(-F.abs(distance) / scale) / (2 * scale)


def _price_gap_share() -> Column:
    """Return the smoothed share of the store's other links with this absolute or relative gap."""
    n_same_gap = (
        F.greatest("n_difference", F.when(F.col("ratio") != 1, F.col("n_ratio"))) - 1
    )
    prior = F.when(F.col("difference") == 0, _PRIOR_LINKS).otherwise(0)
    return (n_same_gap + prior) / (F.col("n_store") + _PRIOR_LINKS) + _UNSEEN_GAP_SHARE
