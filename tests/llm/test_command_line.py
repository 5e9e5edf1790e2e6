"""Tests for running corpus queries from the command line."""

import runpy

from tests.llm import corpus


def test_cli_writes_query_result(spark, sample_dir, tmp_path, monkeypatch):
    arguments = [
        "paragraph_fingerprints",
        sample_dir,
        "--result",
        f"{tmp_path}/prints.parquet",
    ]
    monkeypatch.setattr("sys.argv", ["talkmart.llm", *arguments])
    runpy.run_module("talkmart.llm", run_name="__main__")

    fingerprints = dict(
        corpus.read_stored_rows(str(tmp_path), "prints", "doc_id", "fingerprint")
    )
    texts = dict(corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    assert fingerprints.keys() == texts.keys()
    assert (
        len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts})
        == len(set(texts.values()))
        < len(texts)
    )
