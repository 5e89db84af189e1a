"""Tests for byte- and passage-level deduplication against a brute-force sliding-window search."""

from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import duckdb_sql, queries
from tallymill.llm.recompression import (
    interior_anchors,
    recompress,
    remove_repeated_passages,
)
from tallymill.llm.suffix_arrays import (
    longest_previous_factors,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, id_order, generate_text, sha256
from tests.support import (
    assert_same_rows,
    to_multiset,
    fail_first_task_attempt,
    records,
)


def flags_to_spans(flags: list[bool]) -> tuple:
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def compute_removal_masks(
    rows: list[tuple], width: int, should_remove
) -> list[list[bool]]:
    """Return a mask per row of the windows where ``should_remove(position, positions)`` is true."""
    positions_by_hash = defaultdict(list)
    for doc_id, tokens in rows:
        for start in range(len(tokens) - width + 1):
            positions_by_hash[hash(tokens[start : start + width])].append(
                (id_order(doc_id), start)
            )
    for positions in positions_by_hash.values():
        positions.sort()
    masks = [[False] * len(tokens) for _, tokens in rows]
    for (doc_id, tokens), mask in zip(rows, masks):
        for start in range(len(tokens) - width + 1):
            if should_remove(
                (id_order(doc_id), start),
                positions_by_hash[hash(tokens[start : start + width])],
            ):
                mask[start : start + width] = [True] * width
    return masks


def remove_repeated_bytes_reference(
    rows: list[tuple], width: int, keep_first: bool
) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def should_remove(position, positions):
        return positions[0] < position if keep_first else len(positions) > 1

    return [
        (
            doc_id,
            len(data),
            flags_to_spans(mask),
            bytes(b for b, flag in zip(data, mask) if not flag),
        )
        for (doc_id, data), mask in zip(
            rows, compute_removal_masks(rows, width, should_remove)
        )
    ]


def remove_repeated_passages_reference(rows: list[tuple], width: int) -> list[tuple]:
    rows = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    masks = compute_removal_masks(
        rows, width, lambda position, positions: positions[0][0] < position[0]
    )
    return [
        (
            doc_id,
            len(words),
            flags_to_spans(mask),
            tuple(w for w, flag in zip(words, mask) if not flag),
        )
        for (doc_id, words), mask in zip(rows, masks)
    ]


def count_result_tuples(result_df, normalize=lambda content: content) -> Counter:
    rows = (row.values() for row in records(result_df))
    return Counter(
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            normalize(content),
        )
        for doc_id, size, spans, content in rows
    )


def generate_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Generate exact duplicates, near-duplicates, periodic texts and edge-case rows.

    About a third of the documents share a common passage.
    """
    rng = Random(seed)
    shared_passage = generate_text(rng, 30)
    duplicate_text = generate_text(rng, 60)
    texts = [
        f"{generate_text(rng, n % 9, 4)} {shared_passage} {generate_text(rng, n % 7, 4)}"
        for n in range(40)
    ]
    texts += [duplicate_text] * 20 + [
        duplicate_text.replace(word, "édit") for word in duplicate_text.split()[::6]
    ]
    texts += [generate_text(rng, 80, 2) for _ in range(10)] + [
        generate_text(rng, 40) for _ in range(10)
    ]
    texts += [
        "z" * 900,
        "xy " * 700,
        "xy " * 30,
        "p q\n" * 300,
        "p\tq " * 9,
        generate_text(rng, 9) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    same_id_text = generate_text(rng, 30)
    return (
        rows
        + EDGE_CASE_ROWS
        + [(None, duplicate_text), *[(600, same_id_text)] * 9, (601, same_id_text[20:])]
    )


@pytest.mark.parametrize(
    ("keep_first", "chunk_pieces"), [(True, 512), (True, 3), (False, 3)]
)
def test_byte_dedup_matches_brute_force(
    spark, many_small_tasks, keep_first, chunk_pieces
):
    rows = generate_corpus_with_duplicates(chunk_pieces)
    result_df = remove_repeated_bytes(
        documents(spark, rows), 40, keep_first, chunk_pieces
    )
    assert count_result_tuples(result_df) == Counter(
        remove_repeated_bytes_reference(rows, 40, keep_first)
    )


@pytest.mark.parametrize(("width", "chunk_pieces"), [(25, 512), (12, 3)])
def test_passage_dedup_matches_brute_force(
    spark, many_small_tasks, width, chunk_pieces
):
    rows = generate_corpus_with_duplicates(width)
    result_df = remove_repeated_passages(documents(spark, rows), width, chunk_pieces)
    actual = count_result_tuples(result_df, lambda text: tuple(text.encode().split()))
    assert actual == Counter(remove_repeated_passages_reference(rows, width))


def test_task_retries_do_not_create_false_duplicates(spark):
    rows = [(doc_id, generate_text(Random(doc_id % 7), 100)) for doc_id in range(10)]
    result_df = remove_repeated_bytes(
        fail_first_task_attempt(documents(spark, rows)), keep_first=False
    )
    assert count_result_tuples(result_df) == Counter(
        remove_repeated_bytes_reference(rows, 400, keep_first=False)
    )


def test_detects_minimum_length_duplicate_at_end_of_long_text(spark):
    long_text = generate_text(Random(1), 200_000)
    tail = long_text.split()[-50:]
    docs_df = documents(
        spark, [(1, long_text), (2, long_text[-400:]), (3, long_text[:399])]
    )
    actual = to_multiset(remove_repeated_bytes(docs_df), "doc_id", "kept")
    assert actual == Counter(
        [(1, long_text.encode()), (2, b""), (3, long_text[:399].encode())]
    )

    text_with_duplicate = "a\n" + "\t".join(tail) + " b"
    docs_df = documents(
        spark, [(1, long_text), (2, text_with_duplicate), (3, " ".join(tail[1:]))]
    )
    actual = to_multiset(remove_repeated_passages(docs_df), "doc_id", "text")
    assert actual == Counter([(1, long_text), (2, "a\n b"), (3, " ".join(tail[1:]))])


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).isEmpty()


@given(st.text("ab\0", min_size=8, max_size=60), st.integers(1, 8), st.randoms())
def test_longest_previous_factors_match_brute_force(text, min_length, rng):
    starts = np.arange(len(text) - 7)
    suffix_array, lcp = sort_suffixes(np.frombuffer(text.encode(), np.uint8), starts, 8)
    suffixes = [text[start : start + 8] for start in suffix_array]
    assert suffixes == sorted(suffixes)

    positions = np.array(rng.sample(range(100), len(starts)))
    lengths, sources = longest_previous_factors(positions, lcp, min_length)
    for suffix, position, length, source in zip(suffixes, positions, lengths, sources):
        earlier = [
            other
            for other, other_pos in zip(suffixes, positions)
            if other_pos < position
        ]
        longest = max(
            (len(commonprefix([suffix, other])) for other in earlier), default=0
        )
        assert length == (longest if longest >= min_length else 0)
        if length:
            assert (
                positions[source] < position
                and suffixes[source][:length] == suffix[:length]
            )


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.data())
def test_window_anchor_is_independent_of_context(window, data):
    symbol_hashes = np.random.default_rng(0).integers(0, 2**64, 4, np.uint64)
    prefix, suffix = (
        data.draw(st.lists(st.integers(0, 3), max_size=30)) for _ in range(2)
    )
    standalone_anchors = interior_anchors(symbol_hashes[window], len(window))
    anchors_in_context = interior_anchors(
        symbol_hashes[prefix + window + suffix], len(window)
    )
    assert anchors_in_context[len(prefix)] == standalone_anchors[0]


def test_recompression_assigns_consistent_ids_to_long_symbols():
    words = np.tile(np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64), 2)
    anchors = interior_anchors(words, 50)
    assert (anchors[:1951] == anchors[2000:]).all()
    assert len(set(anchors)) < 2000 / 10
    assert max(level.length.max(initial=0) for level in recompress(words, 50)) >= 10


def test_suffix_array_dedup_query_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus.table("documents")]
    expected = Counter(
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in remove_repeated_bytes_reference(
            rows, 400, keep_first=False
        )
    )
    assert to_multiset(queries.suffix_array_dedup(spark, corpus.folder)) == expected


def test_substring_dedup_query_matches_reference_sql(spark, corpus):
    expected = corpus.sql(duckdb_sql.SUBSTRING_DEDUP, ["documents"])
    assert_same_rows(records(queries.substring_dedup(spark, corpus.folder)), expected)
