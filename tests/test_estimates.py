"""Check estimates against error bounds and models against simple baselines on holdout data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.models.cancellation_risk import predict_cancellations
from daytally.models.forecast import forecast_week
from daytally.models.linkage import link_tickets
from daytally.models.pair_confidence import score_pairs
from daytally.plans.worksheets import estimate_distinct_customers
from daytally.queries import analysis, learning
from daytally.queries.learning import HELD_OUT_FROM
from daytally.sources.exports import Exports
from tests.support.frames import make_df, count_rows, run_statement, write_data_dir


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    labels = labels.astype(bool)
    n_true, n_false = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_true * (n_true + 1) / 2) / (
        n_true * n_false
    )


def overwrite_holdout_values(df, column, value):
    is_holdout = F.col("business_date") >= HELD_OUT_FROM
    return df.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    pairs = run_statement("ticket_order_pairs", sample_dir).filter("t.seq = o.seq")
    diffs = dict(
        pairs.aggregate("business_date, list_sort(list(difference))").fetchall()
    )
    estimates = analysis.approx_difference_quantiles(spark, sample_dir).collect()
    assert {row.business_date: row.n_pairs for row in estimates} == {
        d: len(diffs[d]) for d in diffs
    }
    for day, n_pairs, *values in estimates:
        for quantile, value in zip((0.05, 0.5, 0.95, 0.99), values):
            min_rank = bisect_left(diffs[day], value) + 1
            max_rank = bisect_right(diffs[day], value)
            rank_error = 0.005 * n_pairs + 1
            assert min_rank <= max_rank
            assert min_rank - rank_error <= quantile * n_pairs <= max_rank + rank_error


def test_approx_quantiles_preserve_decimal_precision_of_large_amounts(spark, tmp_path):
    ticket = {
        "file_name": "A.csv",
        "tender": "PedidosYa",
        "amount": "999999999999.0003",
    }
    data_dir = write_data_dir(
        tmp_path,
        pos_tickets=[{**ticket, "order_ts": "2024-03-01"}] * 2,
        platform_orders_es=[{"store": "A", "order_ts": "2024-03-01", "amount": "0"}],
    )
    assert analysis.approx_difference_quantiles(spark, data_dir).first().p50 == Decimal(
        ticket["amount"]
    )


def test_distinct_customer_count_is_exact_at_low_cardinality(spark, odd_dir):
    sales = run_statement("sales", odd_dir).filter("store IS NOT NULL")
    expected = sales.aggregate(
        "store, count(*), count(DISTINCT phone)", "ROLLUP (store)"
    )
    assert count_rows(analysis.approx_distinct_customers(spark, odd_dir)) == Counter(
        expected.fetchall()
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    sales = spark.range(200_000).selectExpr(
        "'101' AS store", "true AS is_sale", "hex(id) AS phone"
    )
    baseline = count_rows(estimate_distinct_customers(sales), "n_phones")
    assert all(n_phones == pytest.approx(200_000, rel=0.03) for (n_phones,) in baseline)
    assert (
        count_rows(
            estimate_distinct_customers(sales.union(sales).repartition(3)), "n_phones"
        )
        == baseline
    )


def test_pair_confidence_ranks_holdout_pairs_without_label_leakage(spark, sample_dir):
    scored = learning.learn_pair_confidence(spark, sample_dir)
    pairs = to_pandas(scored)
    holdout = pairs[pairs.held_out & pairs.label.notna()]
    matched_pairs = run_statement("three_way_pairs", sample_dir).filter(
        "pos_seq = platform_seq"
    )
    expected_labels = matched_pairs.project(
        "store, business_date, seq, comment_ref IS NOT NULL AND ref_matches, comment_ref IS NULL"
    )
    columns = (
        "store",
        "business_date",
        "seq",
        F.expr("label IS TRUE"),
        F.isnull("label"),
    )
    assert count_rows(scored, *columns) == Counter(expected_labels.fetchall())
    assert pairs.confidence.between(0, 1).all()
    assert compute_roc_auc(holdout.label, holdout.confidence) >= 0.95

    exports = Exports(spark, sample_dir)
    relabelled = overwrite_holdout_values(
        exports.till_orders, "comment_ref", "another order"
    )
    rescored = score_pairs(relabelled, exports.mapped_orders, HELD_OUT_FROM)
    assert count_rows(rescored.drop("label")) == count_rows(scored.drop("label"))


def test_cancellation_risk_beats_chance_without_label_leakage(spark, large_dir):
    predictions = learning.learn_cancellation_risk(spark, large_dir)
    orders = to_pandas(predictions)
    holdout = run_statement("english_orders", large_dir).filter(
        "business_date >= '2024-03-11'"
    )
    outcomes = holdout.project(
        "row_id, business_date, status IS NOT DISTINCT FROM 'Cancelled'"
    )
    assert count_rows(predictions.drop("risk")) == Counter(outcomes.fetchall())
    assert orders.cancelled.sum() > 1_000, "too few cancellations to measure the curve"
    assert orders.risk.between(0, 1).all()
    assert compute_roc_auc(orders.cancelled, orders.risk) >= 0.65

    relabelled = overwrite_holdout_values(
        Exports(spark, large_dir).english_orders, "is_active", False
    )
    rescored = predict_cancellations(relabelled, HELD_OUT_FROM)
    assert count_rows(rescored, "row_id", "risk") == count_rows(
        predictions, "row_id", "risk"
    )


def test_forecast_beats_last_week_baseline_without_holdout_leakage(spark, sample_dir):
    forecast = learning.forecast_channel_sales(spark, sample_dir)
    daily = to_pandas(forecast).astype(
        {"actual_total": float, "last_week_total": float}
    )
    assert (daily.groupby("store").size() == 7).all()
    assert (daily.forecast >= 0).all()
    errors = (
        daily[["forecast", "last_week_total"]]
        .sub(daily.actual_total, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.85 * errors.last_week_total

    totals = run_statement("two_way_daily_totals", sample_dir)
    for column, lag_days in (("actual_total", 0), ("last_week_total", 7)):
        shifted = totals.project(
            f"store, business_date + {lag_days} AS shown_on, till_sum"
        )
        expected = shifted.filter(
            "till_sum <> 0 AND shown_on BETWEEN '2024-03-11' AND '2024-03-17'"
        )
        actual = count_rows(
            forecast.where(f"{column} != 0"), "store", "business_date", column
        )
        assert actual == Counter(expected.fetchall())

    masked_tickets = overwrite_holdout_values(
        Exports(spark, sample_dir).tickets, "is_channel", False
    )
    masked_forecast = forecast_week(masked_tickets, HELD_OUT_FROM).drop("actual_total")
    assert count_rows(masked_forecast) == count_rows(forecast.drop("actual_total"))


def test_forecast_gives_ten_week_old_ticket_lower_nonzero_weight(spark):
    schema = (
        "store string, business_date date, amount decimal(18,4), is_channel boolean"
    )
    ages = {"recent": timedelta(weeks=1), "old": timedelta(weeks=10)}
    rows = [
        (store, HELD_OUT_FROM - age, Decimal(100), True) for store, age in ages.items()
    ]
    forecast = forecast_week(make_df(spark, schema, rows), HELD_OUT_FROM)
    weekly_totals = dict(forecast.groupBy("store").sum("forecast").collect())
    assert 0 < weekly_totals["old"] < weekly_totals["recent"]


def test_clusters_are_compact_and_assign_stores_to_nearest_centroid(spark, sample_dir):
    stores = to_pandas(learning.cluster_stores_by_discrepancy(spark, sample_dir))
    shares = stores.filter(like="_share")
    conditions = (
        "verdict = 'FALTANTE'",
        "verdict = 'SOBRANTE'",
        "o.seq IS NULL",
        "t.seq IS NULL",
    )
    pairs = run_statement("ticket_order_pairs", sample_dir).filter("seq IS NOT NULL")
    store_rates = pairs.aggregate(
        "store, " + ", ".join(f"avg(({cond})::INT)" for cond in conditions)
    )
    expected = {
        store: rates for store, *rates in store_rates.fetchall() if max(rates[2:]) < 1
    }
    assert sorted(expected) == sorted(stores.store)
    assert np.allclose(shares, [expected[store] for store in stores.store])
    centroids = shares.groupby(stores.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == stores.cluster).all()
    assert (
        distances.min(axis=1).sum()
        < 0.5 * np.square(shares - shares.mean()).to_numpy().sum()
    )


def test_linkage_recovers_referenced_orders_without_reference_columns(
    spark, sample_dir
):
    exports = Exports(spark, sample_dir)
    sales = exports.till_orders.withColumn("is_channel", F.col("is_sale"))
    orders = exports.mapped_orders.dropDuplicates(["row_id"])
    links = to_pandas(
        link_tickets(sales.drop("comments", "comment_ref"), orders.drop("order_id"))
    )
    true_ids = links.pos_row_id.map(
        dict(sales.select("row_id", "comment_ref").collect())
    )
    linked_ids = links.platform_row_id.map(
        dict(orders.select("row_id", "order_id").collect())
    )
    is_correct = (true_ids == linked_ids)[true_ids.notna()]
    probability = links.probability[true_ids.notna()]

    assert links.pos_row_id.is_unique and links.platform_row_id.is_unique
    assert links.probability.between(0, 1).all()
    assert is_correct.mean() > 0.85
    assert is_correct[probability > 0.9].mean() > 0.95
    assert is_correct[probability < 0.1].mean() < 0.6


def test_linkage_recovers_synthetic_links_with_calibrated_probabilities(
    spark, tmp_path
):
    rng = random.Random(1)
    tickets = []
    orders = []
    true_links = set()
    store_profiles = ("A", 400, 120, 2), ("B", 900, 600, -1), ("C", 2_500, 0, 1)
    for store, n_events, delay, fee in store_profiles:
        for _ in range(n_events):
            order_ts = datetime(2024, 3, 1) + timedelta(
                seconds=rng.randrange(10 * 86_400)
            )
            amount = rng.randrange(500, 4_000, 25) / 100
            scenario = rng.random()
            if scenario > 0.1:
                amount_text = f"{amount:.2f}".replace(".", ",")
                orders.append(
                    {"store": store, "order_ts": str(order_ts), "amount": amount_text}
                )
            if scenario < 0.9:
                ticket_ts = order_ts + timedelta(
                    seconds=delay + int(rng.expovariate(1 / 120))
                )
                fields = {
                    "order_ts": str(ticket_ts),
                    "amount": str(amount + fee * (scenario > 0.75)),
                }
                tickets.append(
                    {"file_name": f"{store}.csv", "tender": "PedidosYa", **fields}
                )
            if 0.1 < scenario < 0.9:
                true_links.add((len(tickets), len(orders)))
        tickets.append({"file_name": f"{store}.csv", "tender": "Total"})
    data_dir = write_data_dir(tmp_path, pos_tickets=tickets, platform_orders_es=orders)

    links = to_pandas(learning.probabilistic_order_linkage(spark, data_dir))
    links["is_right"] = [
        link in true_links for link in zip(links.pos_row_id, links.platform_row_id)
    ]
    accepted = links.is_right[links.probability >= 0.5]
    assert accepted.mean() > 0.97 and accepted.sum() > 0.95 * len(true_links)
    bins = links.groupby(np.digitize(links.probability, [0.1, 0.5, 0.9]))
    assert (bins.probability.mean() - bins.is_right.mean()).abs().max() < 0.2


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (learning.learn_pair_confidence, 0),
        (learning.learn_cancellation_risk, 1),
        (learning.forecast_channel_sales, 7),
        (learning.cluster_stores_by_discrepancy, 1),
        (learning.probabilistic_order_linkage, 1),
        (analysis.approx_distinct_customers, 1),
    ],
)
def test_estimators_handle_minimal_input(spark, tmp_path, query, n_rows):
    sale = {"order_ts": "2024-03-01", "amount": "-5"}
    data_dir = write_data_dir(
        tmp_path,
        pos_tickets=[{"file_name": "A.csv", "tender": "PedidosYa", **sale}] * 2,
        platform_orders_es=[{"store": "A", **sale}],
        platform_orders_en=[{"order_ts": "2024-03-12"}, {"amount": Decimal(5)}],
    )
    estimates = [row[-1] for row in query(spark, data_dir).collect()]
    assert len(estimates) == n_rows
    assert all(estimate >= 0 for estimate in estimates)
