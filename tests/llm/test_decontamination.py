"""Tests for benchmark decontamination against a brute-force comparison of windows and items."""

import re
from collections import Counter
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from tallymill.llm import decontamination, queries
from tallymill.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    flag_contaminated,
)
from tallymill.llm.documents import store
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import to_multiset, get_physical_plan, records


def get_shingles(text: str | None) -> list[str]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    return [" ".join(words[n : n + 5]) for n in range(len(words) - 4)]


def compute_shingle_weight(shingles: Counter) -> int:
    return sum(map(len, shingles.elements()))


def compute_fingerprint(shingles: list[str]) -> int:
    hashes = [
        (xxh64_intdigest(shingle.encode(), 42), len(shingle)) for shingle in shingles
    ]
    votes = (sum(w if h >> bit & 1 else -w for h, w in hashes) for bit in range(64))
    return sum((vote > 0) << bit for bit, vote in enumerate(votes))


def find_matches_brute_force(
    text: str | None, items: list[tuple], radius: int
) -> list[dict]:
    shingles, matches = get_shingles(text), []
    for item_id, item_shingles in (
        (item_id, get_shingles(item)) for item_id, item in items
    ):
        candidates = []
        for start in range(
            max(len(shingles) - len(item_shingles), 0) + 1 if item_shingles else 0
        ):
            window = shingles[start : start + len(item_shingles)]
            window_counts = Counter(window)
            item_counts = Counter(item_shingles)
            if (
                similarity := compute_shingle_weight(window_counts & item_counts)
                / compute_shingle_weight(window_counts | item_counts)
            ) >= 0.8:
                distance = (
                    compute_fingerprint(window) ^ compute_fingerprint(item_shingles)
                ).bit_count()
                candidates += [(-similarity, start, item_id, distance)] * (
                    distance <= radius
                )
        matches += sorted(candidates)[:1]
    return [
        {
            "item_id": item_id,
            "similarity": -neg_similarity,
            "first_word": start,
            "distance": distance,
        }
        for neg_similarity, start, item_id, distance in sorted(matches)
    ]


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("criteria", "broadcast"),
    [(MatchCriteria(), True), (MatchCriteria(radius=7, blocks=4), False)],
)
def test_flag_contaminated_matches_brute_force(
    spark, many_small_tasks, monkeypatch, criteria, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "_BROADCAST_SHINGLES", 0)
    rng = Random(4)
    items = [generate_text(rng, n) for n in (5, 14, 30, 30, 60, 90)]
    items += ["a b " * 10, generate_text(rng, 40, 2)]
    texts = [
        generate_text(rng, 50),
        generate_text(rng, 150, 2),
        " ".join(items),
        "a b " * 30,
        "a b " * 9,
    ]
    for item in items:
        words = item.split()
        edited = [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]]
        variants = [
            item,
            ", ".join(words).upper(),
            *map(" ".join, (words[2:], words[:9], edited)),
        ]
        texts += [
            *variants,
            *(
                f"{generate_text(rng, 20)} {v} {generate_text(rng, 7)}"
                for v in variants
            ),
        ]
    items = [*enumerate(items), (20, None), (21, "too short")]

    docs_df = documents(spark, enumerate(texts))
    result_df = flag_contaminated(docs_df, benchmark(spark, items), criteria)
    expected = [
        find_matches_brute_force(text, items, criteria.radius) for text in texts
    ]
    assert {row["doc_id"]: row["matches"] for row in records(result_df)} == dict(
        enumerate(expected)
    )
    assert any(
        0.8 <= match["similarity"] < 1 for matches in expected for match in matches
    )


def test_drops_only_contaminated_rows_regardless_of_id_or_length(spark):
    item = "Die Straße " + generate_text(Random(5), 20)
    contaminated_rows = [
        (None, item),
        (1, item.upper()),
        (1, item.upper()),
        (9005, item),
    ]
    contaminated_rows.append((2, f"{generate_text(Random(6), 200_000)} {item}"))
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(None, item), (None, item)])
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    rows = [(1, generate_text(Random(7), 20))]
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_query_flags_only_contaminated_documents_without_python_udfs(
    spark, corpus, monkeypatch
):
    def check_plan_and_store(df):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
        return store(df)

    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.upper()), ""])

    monkeypatch.setattr(decontamination, "store", check_plan_and_store)
    items = [normalize(row["text"]) for row in corpus.table("benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in corpus.table("documents")}
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_decontamination(spark, corpus.folder)
    expected = Counter(
        (doc_id, count > 0, count) for doc_id, count in match_counts.items()
    )
    assert to_multiset(result_df, "doc_id", "contaminated", "n_items") == expected
