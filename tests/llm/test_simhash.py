"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallymill.llm import queries
from tallymill.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
)
from tests.support import to_multiset, find_components_brute_force


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(bit << (63 - position) for position, bit in enumerate(bits))


def cluster_brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (
            rows[n][0],
            fingerprints[n],
            min((rows[member][0] for member in component), key=id_order),
        )
        for component in find_components_brute_force(range(len(rows)), edges)
        for n in component
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate a near-duplicate cluster, a chain of edits, exact duplicates and unrelated texts."""
    rng = Random(2)
    base_text = generate_text(rng, 400)
    chain_words = generate_text(rng, 900).split()
    texts = [f"{base_text} {generate_text(rng, n % 12)}" for n in range(150)]
    texts += [" ".join(chain_words[n : n + 600]) for n in range(0, 200, 2)]
    texts += [generate_text(rng, 20)] * 60 + [generate_text(rng, n) for n in range(40)]
    texts += ["Só A", "só\ta", "SÓ A", generate_text(rng, 100_000)]
    return list(zip(rng.sample(range(5000), len(texts)), texts)) + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("distance", "indexed"), [(0, 8), (2, 6), (3, 2), (3, 5), (3, 7), (4, 5)]
)
def test_pigeonring_finds_each_match_within_hamming_distance_exactly_once(
    distance, indexed
):
    bits = [1 << (8 * segment + offset) for segment in range(8) for offset in (0, 3, 7)]
    bit_counts = range(distance + 2)
    differences = np.array(
        [sum(c) for n in bit_counts for c in combinations(bits, n)], np.uint64
    )
    ring_filter = PigeonringFilter(distance, indexed)
    signed = differences.view(np.int64)
    probes = ring_filter.probes()
    match_counts = np.zeros(len(differences), int)
    for probe_index, (_, mask) in enumerate(probes):
        candidates = np.flatnonzero(signed & mask == 0)
        match_counts[
            candidates[ring_filter.near(signed[candidates], probes[: probe_index + 1])]
        ] += 1
    assert (match_counts == (np.bitwise_count(differences) <= distance)).all()


@pytest.mark.parametrize("tile_size", [4096, 7])
def test_clusters_match_brute_force(spark, rows, many_small_tasks, tile_size):
    result_df = group_near_duplicates(documents(spark, rows), tile_size=tile_size)
    actual = to_multiset(result_df, "doc_id", "fingerprint", "component_id").elements()
    unsigned = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    )
    assert unsigned == Counter(cluster_brute_force(rows))


def test_retains_one_complete_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in cluster_brute_force(rows)
        if doc_id == component_id
    }
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "row") == Counter(
        (doc_id, "other") for doc_id, _ in representatives
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus):
    expected = cluster_brute_force(
        [(r["doc_id"], r["text"]) for r in corpus.table("documents")]
    )
    expected_hex = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert to_multiset(queries.simhash_near_dedup(spark, corpus.folder)) == expected_hex
