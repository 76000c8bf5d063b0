"""Helpers for building small test corpora and collecting results as Python rows."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.frames import make_df

# Names the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "band bucket capture count deciding digest lane line_key listed n_lines_dropped_at page piece "
    "place position positions rank row score set_id site_key slot star a.b"
).split()


def make_documents(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df):
    """Add each of ``CLASHING_COLUMNS`` as a literal column whose value is its own name."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def read_corpus_rows(data_dir, table):
    """Read a Parquet table from a corpus directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def words(rng, count, vocab_size=5_000):
    """Generate ``count`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
