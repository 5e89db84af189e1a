"""Tests for merchant name clustering and entity resolution. All business names are fictional."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random
from string import ascii_lowercase

import pytest

from tallymill.merchants import queries
from tallymill.merchants.entities import resolve_entities
from tallymill.merchants.spelling import cluster_names
from tests.support import (
    assert_same_rows,
    create_fact_df,
    group_rows,
    find_components_brute_force,
    records,
)


def is_within_one_edit(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def compute_expected_clusters(fact_rows: list[dict]) -> list[dict]:
    rows_by_name = {
        name: rows for (name,), rows in group_rows(fact_rows, "merchant").items()
    }
    names = rows_by_name.keys() - {None, "", "Unknown Merchant"}
    edges = (pair for pair in combinations(names, 2) if is_within_one_edit(*pair))
    return [
        {
            "merchant": name,
            "transaction_count": len(rows_by_name[name]),
            "canonical_merchant": min(
                cluster, key=lambda member: (-len(rows_by_name[member]), member)
            ),
            "cluster_names": len(cluster),
            "cluster_volume": sum(
                row["amount"] for member in cluster for row in rows_by_name[member]
            ),
        }
        for cluster in find_components_brute_force(names, edges)
        for name in cluster
    ]


def test_clusters_match_connected_components_of_single_edit_pairs(spark, data):
    expected = compute_expected_clusters(data.table("fact_transactions"))
    assert_same_rows(
        records(queries.merchant_name_clusters(spark, data.folder)), expected
    )


def test_transposition_counts_as_two_edits_and_long_names_are_not_truncated(spark):
    long_prefix = "Harrow \U0001f600 " * 300
    names = [
        "Form",
        "From",
        f"{long_prefix}a",
        f"{long_prefix}b",
        f"{long_prefix}xyz",
        "Bolt",
        "bolt",
        "Bolt ",
    ]
    fact_df = create_fact_df(spark, *({"merchant": name} for name in names))
    assert_same_rows(
        records(cluster_names(fact_df)), compute_expected_clusters(records(fact_df))
    )


def test_reference_suffixes_legal_forms_and_typos_resolve_to_same_entity(spark):
    canonical_name = "Thornquist Paper Mill"
    variants = {
        canonical_name: "exact",
        " THORNQUIST PAPER MILL\t": "formatting",
        "Thornquist Paper Mill, Ltd.": "formatting",
        "Thornquist Paper Mill REF 88-1207 week 4": "formatting",
        "Thornquist Paper Mill #4411": "formatting",
        "Thornqist Paper Mill": "typo",
        "Thronquist Papor Mill GmbH": "typo",
    }
    # Similar names remain separate entities if both are frequent or if they are short.
    other_entities = {
        "Vellamore Foods": 30,
        "Vellamora Foods": 25,
        "Acme": 9,
        "Acne": 1,
    }
    counts = dict.fromkeys([*variants, None, " ", "Unknown Merchant"], 1) | {
        canonical_name: 5,
        **other_entities,
    }
    fact_df = create_fact_df(
        spark, *({"merchant": name} for name in counts for _ in range(counts[name]))
    )

    resolved = records(resolve_entities(fact_df))
    assert {
        row["merchant"]: (row["entity_name"], row["match_kind"]) for row in resolved
    } == {
        **{variant: (canonical_name, kind) for variant, kind in variants.items()},
        **{name: (name, "exact") for name in other_entities},
    }


@pytest.mark.parametrize("repeats", [1, 20])
def test_merges_only_verified_typos_regardless_of_name_length_and_row_count(
    spark, repeats
):
    long_name = "Thornquist International Paper And Packaging Mills"
    typos = {
        "Thornqist International Papor And Packaging Mills": long_name,
        "Larkpsur": "Larkspur",
    }
    entity_counts = {
        long_name: 9,
        "Larkspur": 9,
        "Kestrel Freight Ab": 50,
        "Xy Kestrel Freight": 1,
    }
    entity_counts |= {"North Harbour Bank": 100, "South Harbour Bank": 30}
    entity_counts |= {"Vellamore Foods": 15, "Vellamora Foods": 14}
    names = [*typos, *Counter(entity_counts).elements()] * repeats
    resolved = records(
        resolve_entities(create_fact_df(spark, *({"merchant": n} for n in names)))
    )
    actual = {row["merchant"]: row["entity_name"] for row in resolved}
    assert actual == typos | {name: name for name in entity_counts}


def test_resolves_every_pair_of_non_adjacent_edits(spark):
    name = "Abcdefghijklm"

    def generate_edits(text: str, pos: int) -> list[str]:
        suffixes = [text[pos + 1 :], "x" + text[pos:], "y" + text[pos + 1 :]]
        return [
            text[:pos] + suffix
            for suffix in (*suffixes, text[pos : pos + 2][::-1] + text[pos + 2 :])
        ]

    position_pairs = ((i, j) for i, j in combinations(range(len(name)), 2) if j > i + 1)
    typos = {
        typo
        for i, j in position_pairs
        for edited in generate_edits(name, j)
        for typo in generate_edits(edited, i)
    }
    fact_df = create_fact_df(
        spark, *({"merchant": variant} for variant in [*typos, *[name] * 50])
    )
    assert {row["entity_name"] for row in records(resolve_entities(fact_df))} == {name}


def add_typos(rng: Random, name: str) -> str:
    """Return ``name`` with one or two random edits and an optional legal or reference suffix."""
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(name))
        letter = rng.choice(ascii_lowercase)
        name = (
            name[:pos] + rng.choice(["", letter, letter + name[pos]]) + name[pos + 1 :]
        )
    return name + rng.choice(["", " Ltd.", ", LLC", " #7731", " REF 2024/118"])


def test_resolves_noisy_names_with_high_recall_and_no_false_matches(spark):
    rng = Random(11)

    def generate_word() -> str:
        return "".join(rng.choice("bdklmrst") + rng.choice("aeiou") for _ in range(3))

    industries = ["Bank", "Foods", "Freight"]
    names = [
        f"{generate_word()} {generate_word()} {rng.choice(industries)}".title()
        for _ in range(300)
    ]
    expected = {add_typos(rng, name): name for name in names * 4} | {
        name: name for name in names
    }
    fact_df = create_fact_df(
        spark, *({"merchant": variant} for variant in [*expected, *names * 9])
    )

    actual = {
        row["merchant"]: row["entity_name"]
        for row in records(resolve_entities(fact_df))
    }
    assert sum(
        actual[variant] == name for variant, name in expected.items()
    ) >= 0.98 * len(expected)
    assert all(
        actual[variant] == name or actual[variant] not in names
        for variant, name in expected.items()
    )


def test_entity_totals_match_variant_and_row_counts(spark, data):
    rows_by_name = group_rows(
        data.table("raw_transactions") + data.table("fact_transactions"), "merchant"
    )
    resolved = records(queries.merchant_entity_matching(spark, data.folder))
    assert len(group_rows(resolved, "merchant")) == len(resolved)
    assert all(
        row["row_count"] == len(rows_by_name[row["merchant"],]) for row in resolved
    )
    for members in group_rows(resolved, "entity_name").values():
        totals = (len(members), sum(row["row_count"] for row in members))
        assert {(row["entity_texts"], row["entity_rows"]) for row in members} == {
            totals
        }
