"""Test the pipeline end to end on a corpus with injected test cases. Texts, insults and credentials are synthetic."""

import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fetemart.llm.jobs import TOKENIZER, read_table
from fetemart.llm.tokens import TOKEN, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    sample_folder,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, texts, labels, benchmark_items) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_or_redacts_only_expected_documents(
    large_table_spark, tmp_path
):
    spark, rng = large_table_spark, random.Random(0)
    words_by_doc = {doc_id: generate_words(rng, 120) for doc_id in range(200)}
    toxic_ids = set(range(0, 200, 5))
    question = generate_words(rng, 25)
    for doc_id in toxic_ids:
        words_by_doc[doc_id] += ["dolt", "churl"]
    words_by_doc[1] += question
    words_by_doc[2] += ["password:", "Z" * 12]
    words_by_doc |= {
        300: words_by_doc[3],
        301: apply_random_edits(rng, words_by_doc[4], 1),
        302: words_by_doc[10][:-2],
        303: generate_words(rng, 3000),
    }
    texts = [
        (doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()
    ] + list(enumerate(EDGE_CASE_TEXTS[:-1], 400))
    texts += [texts[6], (None, "no id")]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)]
    folder = write_corpus(spark, tmp_path, texts, labels, [(0, " ".join(question))])

    docs_df, expected = read_table(spark, folder, "documents"), dict(texts)
    expected_dtypes = docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {300, 301}, {1}, set()]
    ):
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "secrets":
            expected[2] = expected[2].replace("Z" * 12, "[SECRET]")
        assert (
            docs_df.dtypes == expected_dtypes
            and dict(docs_df.select("doc_id", "text").collect()) == expected
        )
    assert (
        docs_df.count() == len(expected)
        and docs_df.filter("n_chars != length(text)").isEmpty()
    )

    token_bytes = dict.fromkeys(expected, b"")
    for piece in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        assert piece.offset + piece.length <= 2048
        token_bytes[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for doc_id, text in expected.items():
        assert tokenizer.decode(
            np.frombuffer(token_bytes[doc_id], TOKEN)[:-1].tolist()
        ) == (text or "")


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_handles_empty_tables(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, [], [])
    ).count() == len(texts)


def test_jobs_run_without_package_installed_on_workers(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from fetemart.llm import jobs
from fetemart.session import start_session
spark = start_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for job in (corpus_pipeline.run, jobs.embedding_near_duplicates, jobs.document_languages, jobs.quality_likeness):
    assert job(spark, {sample_folder("sf0.001")!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
