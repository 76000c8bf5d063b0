"""Test matching algorithms that SQL cannot express against brute-force implementations."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.operators import closest, piles
from daytally.operators.closest import match_closest
from daytally.operators.closest_solver import UNSETTLED, find_partners
from daytally.operators.similarity import find_candidate_pairs
from daytally.operators.sizing import get_rows_per_slice
from daytally.operators.tolerance import count_tolerance_matches
from daytally.queries import matching, quality
from daytally.rules import TOLERANCE
from tests.support.frames import (
    make_df,
    count_rows,
    run_statement,
    with_settings,
    write_data_dir,
)


def match_closest_first(tickets, orders, reach):
    """Greedily match tickets to orders, smallest time gap first. Rows are (row id, key, second)."""
    candidates = sorted(
        (abs(ticket_second - order_second), ticket_id, order_id)
        for ticket_id, ticket_key, ticket_second in tickets
        for order_id, order_key, order_second in orders
        if ticket_key == order_key and abs(ticket_second - order_second) <= reach
    )
    matches, matched_orders = {}, set()
    for _, ticket_id, order_id in candidates:
        if ticket_id not in matches and order_id not in matched_orders:
            matches[ticket_id] = order_id
            matched_orders.add(order_id)
    return matches


def find_matches_brute_force(rows, reach):
    """Map each row id to the id of its match, or None if it is unmatched.

    Rows are (row id, key, second, is POS). Row ids must be unique across both sides.
    """
    matches = match_closest_first(
        [r[:3] for r in rows if r[3]], [r[:3] for r in rows if not r[3]], reach
    )
    matches |= {order_id: ticket_id for ticket_id, order_id in matches.items()}
    return {row[0]: matches.get(row[0]) for row in rows}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 14), st.booleans()), max_size=24),
    st.randoms(),
    st.data(),
)
def test_solver_agrees_with_brute_force_on_resolved_rows(events, rng, data):
    ids = rng.sample(range(100), len(events))
    rows = sorted(
        ((i, "", *e) for i, e in zip(ids, events)), key=lambda row: (row[2], row[0])
    )
    uncertain_ids = (
        data.draw(st.sets(st.sampled_from(ids), max_size=2)) if ids else set()
    )
    row_ids, times, sides = ([row[field] for row in rows] for field in (0, 2, 3))
    expected = find_matches_brute_force(rows, reach=4)

    partners = find_partners(
        times, sides, row_ids, [i in uncertain_ids for i in row_ids], reach=4
    )
    assert uncertain_ids or UNSETTLED not in partners
    for row_id, partner in zip(row_ids, partners):
        if partner != UNSETTLED:
            assert expected[row_id] == (row_ids[partner] if partner >= 0 else None)


@pytest.mark.usefixtures("tiny_slices")
def test_closest_matching_is_exact_for_groups_split_across_tasks(spark):
    rng = random.Random(3)
    events = [
        *(("dense", rng.randint(0, 250), rng.random() < 0.55) for _ in range(300)),
        *[("piles", 100, True)] * 90,
        *[("piles", 108, False)] * 70,
        *(("piles", rng.randint(80, 130), rng.random() < 0.5) for _ in range(6)),
        *(("small", rng.randint(0, 60), rng.random() < 0.5) for _ in range(8)),
    ]
    rows = [
        (row_id, *event) for row_id, event in zip(rng.sample(range(999), 999), events)
    ]
    df = make_df(spark, "row_id long, key string, second long, is_pos boolean", rows)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = count_rows(
            match_closest(df, ["key"], reach=10), "row_id", "partner_id"
        )
    assert actual == Counter(find_matches_brute_force(rows, reach=10).items())


@pytest.mark.usefixtures("tiny_slices")
def test_closest_matching_bounds_group_size_for_evenly_spaced_events(
    spark, monkeypatch
):
    rng, group_sizes = random.Random(6), []

    def record_group_sizes(func):
        def wrapper(input_df, keys, *args):
            group_sizes.extend(count_rows(input_df, *keys).values())
            return func(input_df, keys, *args)

        return wrapper

    monkeypatch.setattr(closest, "_solve", record_group_sizes(closest._solve))
    monkeypatch.setattr(piles, "_composed", record_group_sizes(piles._composed))
    minutes = {
        "rising": range(601),
        "falling": range(300, -300, -1),
        "piles": [minute for minute in range(90) for _ in range(rng.randint(4, 7))],
        "shuffled": [
            m for m in rng.sample(range(80), 80) for _ in range(rng.randint(1, 5))
        ],
        "interleaved piles": [*range(9)] * 11,
    }
    events = [
        (key, 60 * minute, minute % 2 == 0)
        for key in minutes
        for minute in minutes[key]
    ]
    rows = [(row_id, *event) for row_id, event in enumerate(events)]
    df = make_df(spark, "row_id long, key string, second long, is_pos boolean", rows)
    actual = count_rows(match_closest(df, ["key"], reach=200), "row_id", "partner_id")
    assert actual == Counter(find_matches_brute_force(rows, reach=200).items())
    assert max(group_sizes) <= 3 * get_rows_per_slice(spark)


def fetch_tickets_and_orders(data_dir, columns):
    not_null_filter = "store IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL"
    return [
        run_statement(side, data_dir)
        .filter(not_null_filter)
        .project(columns)
        .fetchall()
        for side in ("channel_tickets", "active_spanish_orders")
    ]


def test_closest_time_matching(spark, odd_dir):
    tickets, orders = fetch_tickets_and_orders(
        odd_dir, "row_id, store || '|' || amount, epoch(ts)"
    )
    ticket_times, order_times = (
        {row[0]: row[2] for row in side} for side in (tickets, orders)
    )
    expected = Counter(
        (ticket_id, order_id, ticket_times[ticket_id] - order_times[order_id])
        for ticket_id, order_id in match_closest_first(
            tickets, orders, reach=3600
        ).items()
    )
    result = matching.closest_time_matching(spark, odd_dir)
    assert (
        count_rows(result, "pos_row_id", "platform_row_id", "lag_seconds") == expected
    )


def compute_match_counts(tickets, orders):
    """Return the ticket count, order count, maximum matching size and rank-based match count.

    The maximum bipartite matching is found with augmenting paths.
    """
    ticket_by_order = {}

    def within_tolerance(ticket_amount, order_amount):
        return TOLERANCE.low <= ticket_amount - order_amount <= TOLERANCE.high

    def augment(ticket_amount, visited):
        for index, order_amount in enumerate(orders):
            if index not in visited and within_tolerance(ticket_amount, order_amount):
                visited.add(index)
                if index not in ticket_by_order or augment(
                    ticket_by_order[index], visited
                ):
                    ticket_by_order[index] = ticket_amount
                    return True
        return False

    n_rank_matches = sum(
        map(
            within_tolerance,
            sorted(tickets, reverse=True),
            sorted(orders, reverse=True),
        )
    )
    return (
        len(tickets),
        len(orders),
        sum(augment(amount, set()) for amount in tickets),
        n_rank_matches,
    )


def test_max_tolerance_matching(spark, odd_dir):
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate(
        fetch_tickets_and_orders(odd_dir, "store, business_date, amount")
    ):
        for store, day, amount in rows:
            groups[store, day][side].append(amount)
    expected = Counter(
        (*key, *compute_match_counts(*sides))
        for key, sides in groups.items()
        if all(sides)
    )
    assert count_rows(matching.max_tolerance_matching(spark, odd_dir)) == expected


@pytest.mark.usefixtures("tiny_slices")
def test_tolerance_matching_is_exact_when_reduced_in_blocks(spark):
    rng = random.Random(4)
    groups = {
        key: [[Decimal(rng.randint(0, 4 * key)) / 10 for _ in range(key)] for _ in "to"]
        for key in range(1, 60)
    }
    rows = (
        [(key, amount) for key in groups for amount in groups[key][side]]
        for side in (0, 1)
    )
    dfs = (make_df(spark, "key long, amount decimal(18,4)", side) for side in rows)
    result = count_tolerance_matches(*dfs, ["key"], TOLERANCE, points_per_block=5)
    assert count_rows(result) == Counter(
        (key, *compute_match_counts(*groups[key])) for key in groups
    )


def edit_distance(left, right):
    left, right = (
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", name)).lower()
        for name in (left, right)
    )
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def misspell(rng, name):
    for _ in range(rng.randint(1, 3)):
        index = rng.randint(0, len(name))
        name = (
            name[:index]
            + rng.choice(["", "a", "B", "á"])
            + name[index + rng.randint(0, 1) :]
        )
    return name


def test_name_suggestions_find_all_names_within_edit_distance_two(spark, tmp_path):
    rng = random.Random(5)
    lengths = [0, 1, 2, 3, 4, 5, 6, 6, 6, 7, 12, 46, 47, 48, 49, 50, 51, 70]
    known = ["".join(rng.choices("abc", k=length)) + "." for length in lengths]
    misspelled = {misspell(rng, name) + " " for name in known for _ in range(10)}
    data_dir = write_data_dir(
        tmp_path,
        store_registry=[
            {"store_name": name, "store": str(i)} for i, name in enumerate(known)
        ]
        + [{"store_name": name} for name in misspelled],
        platform_orders_en=[
            {"store_name": name} for name in [*misspelled, *misspelled, *known, None]
        ],
    )

    def find_suggestion(name):
        distance, index = min(
            (edit_distance(name, other), i) for i, other in enumerate(known)
        )
        return (
            (known[index], str(index), distance)
            if distance <= 2
            else (None, None, None)
        )

    expected = Counter((name, 2, *find_suggestion(name)) for name in misspelled)
    assert count_rows(quality.registry_name_suggestions(spark, data_dir)) == expected


@pytest.mark.parametrize(("n_names", "own_characters"), [(2_000, 10), (300, 4)])
def test_long_names_with_common_prefix_yield_few_candidate_pairs(
    spark, n_names, own_characters
):
    def generate_names(start):
        suffix = f"left(md5(string(id)), {own_characters})"
        ids = spark.range(start, start + n_names)
        return ids.selectExpr(f"sha1('chain') || 'restaurant' || {suffix}")

    pairs = find_candidate_pairs(
        generate_names(0).toDF("text"), generate_names(n_names // 2).toDF("known_text")
    )
    assert n_names // 2 <= pairs.distinct().count() < 40 * n_names


def ticket(time, amount, tender="PedidosYa", order_id=None):
    fields = {"tender": tender, "amount": amount, "order_id": order_id}
    return {"file_name": "Vía Centro.csv", "order_ts": f"2024-03-{time}", **fields}


def order(time, amount, status="Entregado", store="Vía Centro"):
    return {
        "store": store,
        "order_ts": f"2024-03-{time}",
        "amount": amount,
        "status": status,
    }


FOOTER_TICKET = ticket("02", "0", "Total")


def test_suggests_closest_pos_store_for_misspelled_platform_store(spark, tmp_path):
    names = ("Vía Centro Resto", "Via Cetnro", "Puerto", None)
    data_dir = write_data_dir(
        tmp_path,
        pos_tickets=[ticket("01", "5"), FOOTER_TICKET],
        platform_orders_es=[order("01", "5", store=name) for name in names],
    )
    assert count_rows(quality.store_spelling_suggestions(spark, data_dir)) == Counter(
        [("Via Cetnro", 1, 5, 2, "Vía Centro"), ("Puerto", 1, 5, None, None)]
    )


def test_detects_each_injected_gap_cause(spark, tmp_path):
    # The newer export was loaded first.
    duplicate_orders = [
        order("03 18:00", amount)
        | {"order_id": "9", "exported_at": datetime(2024, 3, day)}
        for amount, day in (("31", 6), ("33", 5))
    ]
    cases = [
        ([ticket("01 02:05", "10", order_id="1")] * 2, [order("01 02:00", "10")]),
        ([ticket("01 05:05", "11", "Efectivo")], [order("01 05:00", "11")]),
        ([ticket("01 08:05", "12")], [order("01 08:00", "12", "Cancelado")]),
        ([ticket("01 11:05", "6"), ticket("01 11:06", "7")], [order("01 11:00", "13")]),
        ([ticket("01 14:05", "12.5")], [order("01 14:00", "14")]),
        (
            [ticket("01 17:05", "-3"), ticket("01 17:06", "abc")],
            [order("01 17:00", "15")],
        ),
        ([ticket("01 20:00", "16")], []),
        ([ticket("01 22:05", "18.50")], [order("01 22:00", "18.50")]),
        ([ticket("03 10:05", "22")], [order("03 10:00", "20")]),
        ([ticket("03 14:50", "39")], [order("03 14:00", "10")]),
        ([ticket("03 18:05", "31")], duplicate_orders),
        *(
            ([ticket(f"04 {hour}:05", "9")], [order(f"04 {hour}:00", "5")])
            for hour in (10, 13, 16)
        ),
        ([ticket("02 00:03", "17"), FOOTER_TICKET], [order("01 23:58", "17")]),
    ]
    data_dir = write_data_dir(
        tmp_path,
        pos_tickets=[row for tickets, _ in cases for row in tickets],
        platform_orders_es=[row for _, orders in cases for row in orders],
    )
    day1, day2, day3, day4 = (date(2024, 3, day) for day in (1, 2, 3, 4))
    causes = matching.explain_gap_causes(spark, data_dir)
    assert count_rows(causes.drop("store", "day_gap")) == Counter(
        [
            (day1, "repeated_export", 1, 0, 10),
            (day1, "wrong_tender", 0, 1, -11),
            (day1, "cancelled_order", 1, 0, 12),
            (day1, "split_ticket", 2, 1, 0),
            (day1, "discount", 1, 1, -1.5),
            (day1, "amount_mismatch", 1, 1, -1831.5),
            (day1, "refund", 1, 0, -3),
            (day1, "no_amount", 1, 0, 0),
            (day1, "unrung_order", 0, 1, -15),
            (day1, "ticket_without_order", 1, 0, 16),
            (day1, "midnight_crossing", 0, 1, -17),
            (day2, "midnight_crossing", 1, 0, 17),
            (day3, "surcharge", 1, 1, 2),
            (day3, "ticket_without_order", 1, 0, 39),
            (day3, "unrung_order", 0, 1, -10),
            (day3, "repeated_export", 0, 1, -33),
            (day4, "surcharge", 3, 3, 12),
        ]
    )


def test_cause_amounts_sum_to_daily_gap(spark, odd_dir):
    totals = run_statement("two_way_daily_totals", odd_dir).filter("gap <> 0")
    causes = matching.explain_gap_causes(spark, odd_dir).filter("day_gap != 0")
    cause_totals = causes.groupBy("store", "business_date", "day_gap").sum("amount")
    assert count_rows(cause_totals) == Counter(
        totals.project("store, business_date, gap, gap").fetchall()
    )
