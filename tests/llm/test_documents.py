"""Tests for document keys and for joining findings back to documents."""

import pytest
from pyspark.sql import functions as F

from tallymill.llm import documents as module
from tallymill.llm.documents import KEY, join_sparse_findings, document_key, store
from tests.llm.support import EDGE_CASE_ROWS, documents, id_order
from tests.support import to_multiset, column


def test_keys_preserve_id_order_and_are_unique_per_distinct_row(spark):
    keyed_df = documents(spark, EDGE_CASE_ROWS).select("doc_id", document_key())
    sorted_ids = sorted((doc_id for doc_id, _ in EDGE_CASE_ROWS), key=id_order)
    assert column(keyed_df.orderBy(KEY), "doc_id") == sorted_ids
    assert len(set(column(keyed_df, KEY))) == len(set(EDGE_CASE_ROWS))


@pytest.mark.parametrize("sieve_words", [1, 4])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_or_undersized_prefilter_preserves_join_result(
    spark, monkeypatch, sieve_words, how
):
    monkeypatch.setattr(module, "_SIEVE_WORDS", sieve_words)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((doc_id, "text") for doc_id in range(300))]
    )
    keyed_df = docs_df.select("doc_id", "text", document_key())
    findings_df = store(
        keyed_df.filter("doc_id % 3 = 1")
        .select(KEY, F.lit(7).alias("found"))
        .distinct()
    )
    result_df = join_sparse_findings(keyed_df, findings_df, how)
    expected_df = keyed_df.join(findings_df, KEY, how)
    assert to_multiset(result_df) == to_multiset(expected_df, *result_df.columns)
