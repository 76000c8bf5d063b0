"""Tests for the point-in-time blocklist join against a per-capture replay of the change log."""

import random
from collections import Counter
from datetime import datetime

from daytally.llm import url_filter
from tests.llm.support import with_clashing_columns
from tests.support.frames import make_df, count_rows

ACTIONS = ["remove", "allow", "block"]


def march_day(day):
    return day and datetime(2024, 3, day)


def make_changes(spark, rows):
    rows = [(entry, action, march_day(day)) for entry, action, day in rows]
    return make_df(spark, "entry string, action string, changed_at timestamp_ntz", rows)


def make_captures(spark, rows):
    return make_df(
        spark,
        "url string, fetched_at timestamp_ntz",
        [(url, march_day(day)) for url, day in rows],
    )


def replay_changes(changes, host, path, fetch_day):
    sorted_changes = sorted(
        changes, key=lambda change: (change[2], ACTIONS.index(change[1]))
    )
    state = {
        entry: action
        for entry, action, change_day in sorted_changes
        if change_day <= fetch_day
    }
    matches = [
        (len(domain), len(path_prefix), action == "block", entry)
        for entry, action in state.items()
        for domain, _, path_prefix in [f"{entry}/".partition("/")]
        if action != "remove" and f".{host}".endswith(f".{domain}")
        if f"{path}/".startswith(f"/{path_prefix}")
    ]
    return max(matches)[2:] if matches else (False, None)


def test_matches_captures_against_blocklist_as_of_fetch_time(spark):
    rng = random.Random(1)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    changes = [
        (rng.choice(hosts) + rng.choice(paths), rng.choice(ACTIONS), rng.randint(3, 20))
        for _ in range(90)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(1, 25)) for _ in range(600)
    ]
    captures = make_captures(
        spark, [(f"https://{host}{path}", day) for host, path, day in fetches]
    )
    flagged = url_filter.flag_blocked_urls(captures, make_changes(spark, changes))
    assert count_rows(flagged, "url", "fetched_at", "blocked", "entry") == Counter(
        (
            f"https://{host}{path}",
            march_day(day),
            *replay_changes(changes, host, path, day),
        )
        for host, path, day in fetches
    )


def test_merges_repeated_actions_into_one_interval(spark):
    history = [("block", 1), ("block", 2), ("remove", 4), ("remove", 6), ("block", 6)]
    changes = [("A.example./", *change) for change in history]
    changes += [
        (None, "block", 1),
        ("", "block", 1),
        ("b", None, 1),
        ("b", "block", None),
    ]
    intervals = url_filter.build_validity_intervals(
        make_changes(spark, [*changes, ("b", "ban", 1)])
    )
    assert count_rows(intervals, "entry", "valid_from", "valid_to") == Counter(
        [("a.example", march_day(1), march_day(4)), ("a.example", march_day(6), None)]
    )


def test_handles_edge_case_rows(spark):
    blocked_urls = [
        "HTTP://user:made-up@WWW.Bad.example.:8080//ads/?q=1#top",
        "bad.example/ads",
        "bad.example/ads",
        "http://[::1]:80/",
        f"http://{'a.' * 20_000}bad.example/ads{'/b' * 20_000}",
    ]
    allowed_urls = [
        None,
        "",
        "?",
        "http://bad.example@good.example/ads",
        "http://bad.example?/ads",
    ]
    rows = [(url, 2) for url in blocked_urls + allowed_urls] + [
        ("bad.example/ads", None)
    ]
    captures = with_clashing_columns(make_captures(spark, rows))
    changes = make_changes(
        spark, [("bad.example/ads", "block", 1), ("[::1]", "block", 1)]
    )
    flagged = url_filter.flag_blocked_urls(captures, with_clashing_columns(changes))
    assert flagged.columns == [
        *captures.columns,
        "blocked",
        "entry",
        "valid_from",
        "valid_to",
    ]
    expected = Counter((url, url in blocked_urls and bool(day)) for url, day in rows)
    assert count_rows(flagged, "url", "blocked") == expected
    assert count_rows(
        url_filter.flag_blocked_urls(flagged, changes.limit(0)), "blocked"
    ) == {(False,): len(rows)}
    assert url_filter.flag_blocked_urls(captures.limit(0), changes).isEmpty()
