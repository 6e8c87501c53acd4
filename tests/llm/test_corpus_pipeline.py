"""Test the pipeline on synthetic data with one injected case per stage, plus shared behaviour."""

import hashlib
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyfold.llm.__main__ import main
from tallyfold.llm.queries import COUNTING_TOKENIZER, read_corpus_table
from tallyfold.llm.token_counts import with_token_counts
from tallyfold.llm.vocabularies import resolve_tokenizer_path
from tallyfold.sources.tables import create_summary_df, table_path
from tallyfold.storage.folders import materialize
from tests.llm.support import collect_ordered_by_key, prose
from tests.support import assert_rows, get_executed_plan

CLEAN_DOCS = {key: prose(key, 60 + key) for key in range(30)} | {
    30: None,
    31: "",
    32: prose(32, 50_000),
}
JUNK_DOCS = {key: prose(key, 80).replace(" ", "$$$ ") for key in range(100, 125)}
BENCHMARK_ITEM = prose("item", 30)
# The email address is synthetic test data.
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2] + " more.",
    202: f"{prose(202, 60)} {BENCHMARK_ITEM}",
    203: f"{prose(203, 60)} jo@mail.example.com {prose(204, 30)}",
}
CONFLICTING_COLUMNS = [
    "quality",
    "_quality0",
    "_KEY0",
    "id",
    "contaminated",
    "personal",
    "encoding",
    "a.b",
]

SCRIPT_WITHOUT_PACKAGE = """
import sys

sys.path.insert(0, sys.argv[1])
from tallyfold.llm import queries
from tallyfold.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for query in (queries.personal_data, queries.token_counts, queries.archived_captures):
    assert query(spark, sys.argv[2]).collect()
"""


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, prose("nameless", 70)),
    ]
    docs = create_summary_df(spark, rows, "doc_id long, text string")
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS]
    tables = {
        "documents": docs.select(
            "*", length("text").cast("long").alias("n_chars"), *extra_columns
        ),
        "labels": create_summary_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_summary_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(table_path(folder, name))
    return str(folder)


def test_each_stage_handles_injected_cases_and_preserves_other_rows(
    spark, corpus_dir, monkeypatch
):
    outputs = {}

    def capture_output(docs, stage):
        outputs[stage] = materialize(docs, stage)
        return outputs[stage]

    monkeypatch.setattr(corpus_pipeline, "materialize", capture_output)
    encoded = corpus_pipeline.run(spark, corpus_dir)

    def assert_stage_output(stage, texts):
        assert (
            outputs[stage].dtypes
            == read_corpus_table(spark, corpus_dir, "documents").dtypes
        )
        lengths = {text: len(text) for _, text in texts if text is not None}
        expected = [
            (doc_id, text, lengths.get(text), *CONFLICTING_COLUMNS)
            for doc_id, text in texts
        ]
        assert_rows(outputs[stage], expected)

    expected_docs = CLEAN_DOCS | INJECTED_DOCS | {None: prose("nameless", 70)}
    assert_stage_output("quality", [*expected_docs.items(), (3, CLEAN_DOCS[3])])
    del expected_docs[200], expected_docs[201]
    assert_stage_output("near_duplicates", expected_docs.items())
    del expected_docs[202]
    assert_stage_output("decontamination", expected_docs.items())
    expected_docs[203] = expected_docs[203].replace("jo@mail.example.com", "[EMAIL]")
    assert_stage_output("personal_data", expected_docs.items())
    digests = [
        (doc_id, hashlib.sha256((expected_docs[doc_id] or "").encode()).hexdigest())
        for doc_id in expected_docs
    ]
    assert_rows(encoded.select("doc_id", "decoded_sha256"), digests)


def test_empty_tables_produce_empty_output(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(table_path(tmp_path, name))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


@pytest.mark.parametrize("stage", ["decontamination", "personal_data", "encoding"])
def test_per_document_stage_uses_one_udf_pass_without_shuffle(spark, corpus_dir, stage):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    plan = get_executed_plan(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus_dir)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_overwrites_existing_output_column_and_handles_invalid_utf8(spark):
    # The invalid UTF-8 byte is synthetic test data.
    docs = spark.sql("SELECT 1 doc_id, string(X'61FF') text, 'old' tokens")
    result_df = with_token_counts(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    assert result_df.columns == docs.columns and collect_ordered_by_key(
        result_df, "tokens.n_bytes"
    ) == [4]
    assert_rows(
        with_token_counts(docs.limit(0), resolve_tokenizer_path(COUNTING_TOKENIZER)), []
    )


def test_cli_runs_query(spark, corpus_dir, tmp_path):
    main(["benchmark-contamination", corpus_dir, str(tmp_path)])
    assert_rows(
        spark.read.parquet(str(tmp_path)).filter("contaminated").select("doc_id"),
        [(202,)],
    )


def test_executors_do_not_need_package_installed(tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    command = [sys.executable, "-c", SCRIPT_WITHOUT_PACKAGE, str(root), data_dir]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
