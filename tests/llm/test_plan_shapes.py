"""Tests for the query plan properties that determine how the corpus operators perform at scale."""

import re
from unittest.mock import Mock

import pytest

from talkmart.llm import license_scan, queries, simhash
from talkmart.llm.tables import DOCUMENTS
from talkmart.sources.tables import read_table
from tests.settings import temporary_settings
from tests.test_plan_shapes import plan_of, count_shuffles


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr("talkmart.sources.tables._SMALL_TABLE_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_python_operators(df) -> int:
    return len(re.findall("EvalPython|InArrow|InPandas", plan_of(df)))


@pytest.mark.parametrize(
    ("query", "expected_python_steps"),
    [
        (queries.benchmark_contamination, 1),
        (queries.token_digests, 1),
        (queries.page_texts, 1),
        (queries.quality_scores, 1),
        (queries.personal_data_findings, 1),
        (queries.paragraph_fingerprints, 0),
        (queries.secret_findings, 0),
    ],
)
def test_row_wise_query_has_one_scan_and_no_shuffle(
    spark, sample_dir, query, expected_python_steps
):
    result_df = query(spark, sample_dir)
    assert plan_of(result_df).count("FileScan") == 1
    assert (count_shuffles(result_df), count_python_operators(result_df)) == (
        0,
        expected_python_steps,
    )


def test_license_scan_broadcast_joins_kgrams_in_single_pass(
    spark, sample_dir, monkeypatch
):
    materialize_spy = Mock(wraps=license_scan.materialize)
    monkeypatch.setattr(license_scan, "materialize", materialize_spy)
    result_df = queries.license_findings(spark, sample_dir)
    [hits_df] = (call.args[0] for call in materialize_spy.call_args_list)
    assert re.search(r"BroadcastHashJoin \[own_hash", plan_of(hits_df))
    assert (plan_of(hits_df).count("FileScan"), count_shuffles(hits_df)) == (1, 0)
    assert not set(hits_df.inputFiles()) & set(result_df.inputFiles())
    assert count_python_operators(hits_df) == count_python_operators(result_df) == 0
    # A single whole-stage codegen stage avoids copying a document's words for each hit.
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        operators = plan_of(hits_df.select("*")).split("FileScan")[0].splitlines()[1:-1]
    assert len({re.search(r"\*\(\d+\)", operator)[0] for operator in operators}) == 1


def test_deduplication_shuffles_document_text_once(spark, sample_dir):
    deduplicated_df = simhash.drop_near_duplicates(
        read_table(spark, sample_dir, DOCUMENTS)
    )
    plan_above_scan = plan_of(deduplicated_df).split("FileScan parquet [doc_id")[0]
    assert plan_above_scan.count("Exchange ") == 1
