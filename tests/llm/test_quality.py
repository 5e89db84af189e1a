"""Tests for the line-level quality CRF against brute-force enumeration and held-out labels."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.crf import ChainField
from tallymill.llm.quality import drop_low_quality, score_documents, train_line_model
from tests.llm.support import EDGE_CASE_ROWS, documents, table
from tests.support import to_multiset, records


def generate_line(rng: Random, is_good: bool, num_words: int = 12) -> str:
    words = [
        "".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "." if is_good else "$$$ ".join(words)


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(8)
    return [
        (n, "\n".join(generate_line(rng, n % 2) for _ in range(6))) for n in range(80)
    ]


@pytest.fixture(scope="module")
def model(spark, examples) -> ChainField:
    labels_df = create_labels_df(spark, [(n, n % 2) for n, _ in examples])
    return train_line_model(documents(spark, examples), labels_df)


def test_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    crf = ChainField(rng.normal(size=3), 1.3)
    lengths = np.array([4, 1, 3])
    transition_mask = np.array([1, 1, 1, 0, 0, 1, 1])
    labellings = np.array(list(product((0, 1), repeat=8)))
    scores = (
        labellings @ (features @ crf.weights)
        - 1.3 * np.abs(np.diff(labellings)) @ transition_mask
    )
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert crf.marginals(features, lengths) == pytest.approx(probabilities @ labellings)

    labels = labellings[90]
    params = np.append(crf.weights, crf.switch_cost)
    loss, gradient = crf.loss(features, labels, lengths)
    perturbed_crfs = (ChainField(p[:-1], p[-1]) for p in params + 1e-6 * np.eye(4))
    perturbed_results = (
        other.loss(features, labels, lengths) for other in perturbed_crfs
    )
    assert loss == pytest.approx(-np.log(probabilities[90]))
    assert gradient == pytest.approx(
        [(new_loss - loss) / 1e-6 for new_loss, _ in perturbed_results], abs=1e-4
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = Random(9)
    lines = [generate_line(rng, True, 60) for _ in range(4)]
    lines += [generate_line(rng, False) for _ in range(4)]
    [row] = records(score_documents(documents(spark, [(1, "\n".join(lines))]), model))
    assert min(row["line_scores"][:3]) > 0.9 and max(row["line_scores"][5:]) < 0.1
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=[*map(len, lines)])
    )


def test_handles_edge_case_rows_long_texts_and_empty_input(spark, model, examples):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "\n".join(generate_line(Random(n), True) for n in range(20_000))),
    ]
    scores = records(score_documents(documents(spark, rows), model))
    assert Counter(row["doc_id"] for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scores)
    scores_by_id = {row["doc_id"]: row["score"] for row in scores}
    assert scores_by_id[9001] == scores_by_id[9002] == 0 and scores_by_id[1] > 0.9
    assert score_documents(documents(spark, []), model).isEmpty()

    docs_df = documents(spark, examples)
    assert to_multiset(drop_low_quality(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id % 2 = 1")
    )


def test_training_ignores_invalid_and_duplicate_labels(spark, model, examples):
    labels = [(n, n % 2) for n, _ in examples] * 2
    labels += [(None, 1), (9004, None), (9005, 0), (9005, 1), (9001, 1), (777, 0)]
    retrained = train_line_model(
        documents(spark, examples * 2 + EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )
    assert retrained.weights == pytest.approx(model.weights)


def test_model_trained_without_labels_retains_all_documents(spark, examples):
    docs_df = documents(spark, examples)
    untrained = train_line_model(docs_df, create_labels_df(spark, []))
    assert drop_low_quality(docs_df, untrained).count() == len(examples)


def test_predicts_held_out_labels(spark, large_data):
    true_labels = {row["doc_id"]: row["quality"] for row in large_data.table("labels")}
    held_out = records(
        queries.quality_classifier(spark, large_data.folder).filter("held_out")
    )
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"]) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.98
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read(spark, corpus.folder, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus.folder}/documents.parquet")
    original, retrained = (
        queries.quality_model(spark, f) for f in (corpus.folder, str(tmp_path))
    )
    assert retrained.weights == pytest.approx(original.weights)
