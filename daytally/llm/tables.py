"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``source`` and ``n_chars``; ``pages`` has ``page_id``,
``url`` and ``html``; ``labels`` has ``doc_id`` and ``quality``; ``benchmark`` has ``item_id`` and
``text``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from daytally.filesystem import escape_glob
from daytally.operators.sizing import repartition_small_file


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file across cores."""
    return repartition_small_file(
        read(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def get_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
