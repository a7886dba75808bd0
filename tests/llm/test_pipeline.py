"""Test each pipeline stage, and all jobs on empty tables. The credential in this file is fake."""

import subprocess
import sys
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from askmart.catalog import get_module_jobs
from askmart.llm import corpus, jobs
from askmart.llm.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_ROWS,
    random_text,
    add_conflicting_columns,
    write_corpus,
)

JOBS = [job for job in get_module_jobs(jobs).values() if job is not jobs.sql_definition]


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = "Subscribe to our letter"
    original = random_text("original", 200)
    rows = [
        (n, f"{random_text(n, 80)} {'rude' if n < 20 else ''}\n{footer}")
        for n in range(100)
    ]
    rows += [
        (200, original),
        (201, f"{original} more"),
        (200, original),
        (None, original),
    ]
    rows += [
        (300, f"{random_text(300, 80)} password = hunter2hunter2"),
        (400, "spam and eggs " * 40),
    ]
    rows += [
        (None, random_text("no id", 80)),
        (500, random_text("long", 30_000)),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in rows],
        labels=[(n, 1, int(n < 20)) for n in (*range(100), 200, 500)]
        + [(None, None, None)],
    )
    docs = corpus.read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialise(
            stage(
                spark,
                add_conflicting_columns(docs, "kept", "rate", "n_tokens"),
                corpus_dir,
            )
        )
        stage_outputs[name] = docs.collect()
    ids_by_stage = {
        name: [row.doc_id for row in output] for name, output in stage_outputs.items()
    }

    assert set(ids_by_stage["quality_rules"]) == {*range(100), 200, 201, 300, 500, None}
    assert not any(footer in row.text for row in stage_outputs["quality_rules"])
    assert Counter(ids_by_stage["jaccard_join"]) == Counter(
        [*range(100), 200, 300, 500, None]
    )
    (redacted,) = set(stage_outputs["secret_scan"]) - set(stage_outputs["jaccard_join"])
    assert redacted.text.endswith("password = [SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert len(set(ids_by_stage["domain_mixing"]) & set(range(20))) < 20
    assert set(stage_outputs["domain_mixing"]) < set(stage_outputs["secret_scan"])
    assert Counter(ids_by_stage["bpe_encoding"]) == Counter(
        ids_by_stage["domain_mixing"]
    )
    assert all(
        r.round_trips and r.n_tokens == len(r.token_ids) > 0
        for r in stage_outputs["bpe_encoding"]
    )


def test_restart_skips_completed_stages_and_scratch_files_are_deleted(
    spark, tmp_path, monkeypatch
):
    scratch_files = []

    def materialising_stage(spark, docs, data_dir):
        materialised_df = materialise(docs)
        scratch_files.extend(materialised_df.inputFiles())
        return materialised_df

    def failing_stage(spark, docs, data_dir):
        raise OSError("stopped")

    corpus_dir = write_corpus(spark, tmp_path, documents=[(1, "text", "en", "web", 4)])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", materialising_stage), ("second", failing_stage)],
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/staging")
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )

    resumed_stages = [("first", failing_stage), ("second", corpus_pipeline.tokenise)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", resumed_stages)
    assert (
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/staging").first().n_tokens
        == 1
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []


def test_runs_without_package_installed_on_executors(small_dir, tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from askmart.session import build_session
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
result = corpus_pipeline.run(spark, {small_dir!r})
assert 0 < result.where("round_trips").count() == result.count()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
