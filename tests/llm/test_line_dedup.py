"""Tests for per-site boilerplate line removal."""

from collections import Counter

import duckdb
import pytest

from daytally.llm import line_dedup, queries
from tests.llm.support import with_clashing_columns
from tests.support.frames import make_df, count_rows, with_settings

PAGES_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(params=["broadcast lists", "joined lists"])
def either_way(request, monkeypatch):
    """Run a test on both the broadcast path and the join fallback for large boilerplate lists."""
    if request.param == "joined lists":
        monkeypatch.setattr(line_dedup, "_MOST_BROADCAST_LINES", -1)


def test_drops_line_only_on_sites_where_it_exceeds_ratio(spark, either_way):
    rows = [
        (n, "often", f"own {n}\n Menu\r\n\nend {n}" if n < 3 else "x\nx\nx")
        for n in range(4)
    ]
    rows += [
        (n, "half", f"own {n}\nMenu" if n < 7 else f"own {n}") for n in range(4, 10)
    ]
    rows += [(10, "tiny", "Menu")]
    actual = line_dedup.drop_boilerplate(
        make_df(spark, PAGES_SCHEMA, rows), ratio=0.5, min_pages=2
    )
    assert count_rows(actual) == Counter(
        [(n, "often", f"own {n}\n\nend {n}", 1) for n in range(3)]
        + [(*r, 0) for r in rows[3:]]
    )


def test_handles_edge_case_rows(spark, either_way):
    unique_lines = [f"line {n}" for n in range(50_000)]
    cases = [
        (1, None, "Menu", "", 1),
        (1, None, "Menu", "", 1),
        (1, None, "other\nMenu", "other", 1),
        (None, None, "Menu\nno id\nMenu\n", "no id\n", 2),
        (2, None, None, None, 0),
        (3, None, "", "", 0),
        (
            4,
            None,
            "\nMenu\n".join(unique_lines),
            "\n".join(unique_lines),
            len(unique_lines) - 1,
        ),
        (5, "", "Menu", "Menu", 0),
    ]
    docs = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    actual = line_dedup.drop_boilerplate(docs)
    assert actual.columns == [*docs.columns, "n_lines_dropped"]
    expected = Counter((case[0], *case[3:]) for case in cases)
    assert count_rows(actual, "doc_id", "text", "n_lines_dropped") == expected
    assert line_dedup.drop_boilerplate(docs.limit(0)).isEmpty()


def test_shuffles_documents_only_for_large_boilerplate_lists(spark, capsys):
    for n_lines, expect_shuffle in ((3, False), (2_000, True)):
        boilerplate = "\n".join(f"shared {line}" for line in range(n_lines))
        docs = make_df(
            spark,
            PAGES_SCHEMA,
            [(n, "site", f"{boilerplate}\nown {n}") for n in range(6)],
        )
        with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            actual = line_dedup.drop_boilerplate(docs)
            actual.explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == expect_shuffle
        assert count_rows(actual) == Counter(
            (n, "site", f"own {n}", n_lines) for n in range(6)
        )


def test_sample_matches_reference_sql(spark, large_dir, either_way):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
    actual = queries.texts_without_boilerplate(spark, large_dir)
    assert actual.columns == expected.columns
    assert count_rows(actual) == Counter(expected.fetchall())
