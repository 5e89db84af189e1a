"""Tests for the license rules and the resolution of overlapping matches."""

import re
from collections import Counter

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tallymill.llm import duckdb_sql, queries
from tallymill.llm.license_rules import RULES, Rule
from tallymill.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, to_multiset, get_physical_plan, records

# Synthetic notices mapped to the labels expected after overlap resolution.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "cc by nc, and again: CC_BY_NC": ["cc-by-nc", "cc-by-nc"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License, version 3 or later": ["gpl-3-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit-or-apache-2"],
    "under the MIT License or the Apache License, Version 2.0": ["mit-or-apache-2"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Apache License\nVersion 2.0. All rights reserved.": [
        "apache-2",
        "all-rights-reserved",
    ],
    "Er kam mit dem Zug, and they submit licenses": [],
    "under the émit license": [],
}


def run_license_scan(spark, texts, **options) -> list[dict]:
    rows = records(scan_licenses(documents(spark, enumerate(texts)), **options))
    return sorted(rows, key=lambda row: row["doc_id"])


def test_notices_get_their_most_specific_labels(spark):
    rows = run_license_scan(spark, NOTICES)
    assert [
        [detection["label"] for detection in row["detections"]] for row in rows
    ] == [*NOTICES.values()]
    assert [row["score"] > 0 for row in rows] == [
        bool(labels) for labels in NOTICES.values()
    ]
    assert "cc-by-nc" in [match["label"] for match in rows[1]["matches"]]


def test_every_rule_matches_text_generated_from_its_pattern(spark):
    generate_only = settings(phases=[Phase.generate], database=None, derandomize=True)
    strategies = (st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)
    texts = [
        find(strategy, bool, settings=generate_only).replace("@", "")
        for strategy in strategies
    ]
    assert len(texts) >= 200
    for rule_index, (text, row) in enumerate(
        zip(texts, run_license_scan(spark, [f"x, {t}." for t in texts]))
    ):
        matches = {(m["rule"], m["first_word"], m["last_word"]) for m in row["matches"]}
        assert (rule_index, 1, len(text.split())) in matches, text


def test_containment_takes_precedence_over_priority(spark):
    rules = [
        Rule("inner", "@b", 1.0),
        Rule("left", "@a b c", 0.5),
        Rule("right", "c @d", 0.9),
    ]
    overlap_row, disjoint_row = run_license_scan(
        spark, ["a b c d", "b c d"], rules=rules
    )
    assert (
        [detection["label"] for detection in overlap_row["detections"]],
        overlap_row["score"],
    ) == (["left"], 0.5)
    assert [detection["label"] for detection in disjoint_row["detections"]] == [
        "inner",
        "right",
    ]


@pytest.mark.parametrize("pattern", ["no keyword", "@two @keywords", "@licen[cs]e"])
def test_rule_requires_exactly_one_literal_keyword(spark, pattern):
    with pytest.raises(ValueError, match="plain word"):
        scan_licenses(documents(spark, []), [Rule("x", pattern, 1.0)])


def test_handles_edge_case_rows_long_texts_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "word " * 200_000 + "cc by nc. " * 2_000)]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "size(detections)"
    )
    assert to_multiset(result_df) == Counter(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (1, 2_000)]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(spark, corpus):
    result_df = queries.license_scan(spark, corpus.folder)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = records(result_df)
    expected = corpus.sql(duckdb_sql.BASE_LICENSE_PHRASES, ["documents"])
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(
        {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert any("gpl-3" in row["labels"] for row in rows)
