"""End-to-end tests that each stage filters its input and clean documents are packed intact."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from daytally.llm import tables
from tests.llm.support import collect_dicts, with_clashing_columns
from tests.support.frames import make_df

PROSE_WORDS = "the a river mill quiet bends past old stone bridge under morning light and slowly".split()
FOOTER = "the old mill and the quiet river"


def write_corpus_folder(spark, output_dir, docs, labels, benchmark_items):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    dfs_by_table = {
        "documents": with_clashing_columns(
            make_df(spark, schema, [(*doc, None, "site", None) for doc in docs])
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in dfs_by_table.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_drops_injected_bad_documents_and_packs_the_rest(spark, tmp_path):
    rng = random.Random(1)
    *texts, item, extra_text = (
        " ".join(rng.choices(PROSE_WORDS, k=n)) for n in [120] * 29 + [1_500, 40, 99]
    )
    clean_texts = dict(enumerate(texts))
    docs = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()]
    docs += [(doc_id, f"BUY!! {doc_id} NOW### $$$ " * 30) for doc_id in range(30, 45)]
    docs += [
        (50, clean_texts[0]),
        (51, f"{clean_texts[1]} slowly"),
        (52, f"{extra_text} {item}"),
        (53, FOOTER),
    ]
    docs += [docs[2], (None, extra_text)]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(15, 40)]
    data_dir = write_corpus_folder(spark, tmp_path, docs, labels, [(1, item)])

    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        collect_dicts(corpus_pipeline.run(spark, data_dir)),
        key=lambda row: row["start"],
    ):
        ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_file())
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == clean_texts


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_corpus_folder(spark, tmp_path, [], [], [])
    docs = tables.read(spark, data_dir, "documents")
    *filtered, packed = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes and result.isEmpty() for result in filtered)
    assert packed.isEmpty()


def test_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 2_000),
    ]
    data_dir = write_corpus_folder(
        spark, tmp_path, rows, [(None, None)], [(None, None)]
    )
    docs = tables.read(spark, data_dir, "documents").withColumn(
        "source", F.lit(None).cast("string")
    )
    expected = {
        "quality_classifier": [None, 3, 3, 4],
        "line_dedup": [1, 2, None, 3, 3, 4],
        "jaccard_join": [1, 2, 3, 4],
        "decontamination": [1, 2, None, 3, 3, 4],
        "packing": [1, 2, None, 3, 3, 4, 4],
    }
    for name, stage in corpus_pipeline.STAGES:
        actual = Counter(
            row["doc_id"] for row in collect_dicts(stage(spark, docs, data_dir))
        )
        assert actual == Counter(expected[name])
