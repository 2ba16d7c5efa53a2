"""Per-stage and end-to-end tests for the corpus pipeline."""

import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starsieve.llm import jobs
from starsieve.llm.chunks import resolve_tokenizer_path
from starsieve.sources.inputs import read_table
from starsieve.sources.scratch import materialize
from tests.helpers import to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, make_documents_df, make_random_text


def outputs(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, sample):
    join_clause = "documents JOIN labels USING (doc_id)"
    toxic_text = sample.query(f"SELECT min(text) FROM {join_clause} WHERE toxic = 1")[
        0
    ][0].as_py()
    benchmark_text = sample.query("SELECT min(text) FROM benchmark")[0][0].as_py()
    original = make_random_text(1, 2000)
    passage = make_random_text(2, 60)
    unique_text = make_random_text(3, 200)
    texts = [
        f"{original}\n{passage}",
        toxic_text,
        f"{original}\n{passage} too",
        f"{unique_text}:{passage}",
        f"{make_random_text(4, 90)} {benchmark_text}",
        passage,
    ]
    docs_df = make_documents_df(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *stage_outputs, packed_df = outputs(spark, docs_df, sample.dir)
    stage_outputs = list(map(by_id, stage_outputs))
    assert list(map(sorted, stage_outputs)) == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 4],
        [0, 3],
    ]
    assert stage_outputs[-1][3] == {
        "doc_id": 3,
        "text": f"{unique_text}:",
        "n_chars": len(unique_text) + 1,
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    token_ids = [
        token
        for text in (texts[0], f"{unique_text}:")
        for token in (*tokenizer.encode(text).ids, 2)
    ]
    sequences = to_records(packed_df.orderBy("doc_id", "start"))
    assert b"".join(seq["ids"] for seq in sequences) == struct.pack(
        f"<{len(token_ids)}I", *token_ids
    )


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, (3, "x"), (None, "no id")]])
def test_handles_edge_case_rows_and_column_name_collisions(spark, tiny, texts):
    colliding_columns = (
        "toxic",
        "severity",
        "fingerprint",
        "component_id",
        "removed",
        "block",
        "seed",
        "length",
        "n_chars",
    )
    docs_df = make_documents_df(spark, texts).withColumns(
        {name: F.lit(None).cast("long") for name in colliding_columns}
    )
    *_, clean_df, packed_df = outputs(spark, docs_df, tiny.dir)
    assert packed_df.where("start = 0").count() == clean_df.count() >= len(texts) - 3


def test_full_run_drops_toxic_and_retains_most_documents(spark, tiny):
    packed_doc_ids = {
        row["doc_id"]
        for row in to_records(corpus_pipeline.run(spark, tiny.dir).select("doc_id"))
    }
    toxic_doc_ids = {
        row["doc_id"] for row in to_records(tiny.query("FROM labels WHERE toxic = 1"))
    }
    assert packed_doc_ids.isdisjoint(toxic_doc_ids)
    assert len(packed_doc_ids) > 0.6 * read_table(spark, tiny.dir, "documents").count()


def test_interrupted_run_resumes_from_incomplete_stage(spark, tiny, out, monkeypatch):
    def raise_interrupt(spark, docs, data_dir):
        raise InterruptedError

    *_, (first_stage, decontaminate), (last_stage, pack) = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage, decontaminate), (last_stage, raise_interrupt)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, tiny.dir, out.root.uri)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage, raise_interrupt), (last_stage, pack)]
    )
    packed_df = corpus_pipeline.publish(spark, tiny.dir, out.root.uri)
    clean_df = jobs.benchmark_overlaps(spark, tiny.dir).where("NOT contaminated")
    assert by_id(packed_df.where("start = 0")).keys() == by_id(clean_df).keys()
    expected_counts = {"rows_in": clean_df.count(), "rows_out": packed_df.count()}
    assert out.read_report(f"reports/{last_stage}") == expected_counts
