"""Tests for the corpus pipeline stages, from raw documents to tokens."""

from collections import Counter

import corpus_pipeline
from tallymill.llm import queries
from tallymill.runtime.scratch import materialize
from tests.llm.support import documents, sha256
from tests.support import to_multiset, column


def test_each_stage_affects_only_its_target_rows(spark, corpus):
    high_quality_ids = {
        row["doc_id"] for row in corpus.table("labels") if row["quality"] == 1
    }
    items = [row["text"] for row in corpus.table("benchmark")]
    texts = (
        row["text"]
        for row in corpus.table("documents")
        if row["doc_id"] in high_quality_ids
    )
    clean_texts = [
        t
        for t in texts
        if len(t) > 3000 and not any(phrase in t for phrase in [*items, "token"])
    ]
    first, second, third, fourth = (
        "".join(c for c in t if not c.isdigit()) for t in clean_texts[:4]
    )
    # Synthetic cases: spam, a near-duplicate, a benchmark leak, a credential and edge-case rows.
    rows = [
        (1, first),
        (1, first),
        (2, "BUY$$$ NOW$$$ " * 50),
        (3, first + " Ende."),
        (6, None),
    ]
    rows += [
        (4, f"{second} {items[0]}"),
        (5, f'{third} token = "{"0a" * 20}"'),
        (None, fourth),
    ]

    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus.folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(Counter(column(docs_df, "doc_id")))
    expected_ids = [[1, 1, 3, 4, 5, None], [1, 4, 5, None], [1, 5, None], [1, 5, None]]
    assert ids_by_stage == list(map(Counter, expected_ids))
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus.folder)
    expected_rows = [(1, first), (5, f'{third} token = "[SECRET]"'), (None, fourth)]
    assert to_multiset(tokens_df, "doc_id", "decoded_sha256") == Counter(
        (n, sha256(t)) for n, t in expected_rows
    )


def test_pipeline_retains_most_documents_without_duplicates(spark, corpus):
    ids = column(corpus_pipeline.run(spark, corpus.folder), "doc_id")
    assert len(ids) == len(set(ids)) > 0.6 * len(corpus.table("documents"))


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read(spark, corpus.folder, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
