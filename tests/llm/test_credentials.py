"""Tests for secret scanning. All credentials here are fake and grant no access."""

import re
from collections import Counter
from random import Random

from tallymill.llm import queries
from tallymill.llm.credentials import SECRET_PATTERNS, redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, sha256
from tests.support import to_multiset, records

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "made/UP+" * 5

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_base_spans(text: str, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def link_spans_brute_force(text: str, max_gap: int) -> list[dict]:
    matches = [
        (*match.span(match.re.groups), rule)
        for rule in SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups] or "") >= rule.min_length
    ]
    spans = []
    for start, end, rule in sorted(matches, key=lambda span: span[0]):
        candidates = [
            (gap, other_start)
            for other_start, other_end, other in matches
            if other.kind in rule.needs
            and 0 <= (gap := max(other_start - end, start - other_end)) <= max_gap
            if "\n\n" not in text[min(start, other_start) : max(start, other_start)]
        ]
        if candidates or not rule.needs:
            nearest = min(candidates)[1] if candidates else None
            spans.append(
                {"start": start, "end": end, "kind": rule.kind, "linked_to": nearest}
            )
    return spans


def detect_credential_spans(spark, texts, **options) -> list[list[dict]]:
    rows = records(scan_secrets(documents(spark, enumerate(texts)), **options))
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"{KEY} alone": [],
        f"id {ACCESS} with {KEY}": ["access", "key"],
        f"id {ACCESS}\n\n{KEY}": ["access"],
        f"{ACCESS}\n[other profile]\n{KEY}": ["access"],
        f"{ACCESS}{' ' * 200}{KEY}": ["access", "key"],
        f"{ACCESS}{' ' * 201}{KEY}": ["access"],
        "password: abcd": [],
        "user = ann and https://example.org": [],
        "host=db.example.org user=ann pwd=abcd": ["host", "user", "password"],
        "mysql://ann:abcd@db.example.org:3306/x": ["url_user", "url_password", "url"],
    }
    kinds = [
        [span["kind"] for span in spans]
        for spans in detect_credential_spans(spark, cases)
    ]
    assert kinds == list(cases.values())


def test_interval_join_matches_brute_force(spark, many_small_tasks):
    rng = Random(3)
    fragments = [
        ACCESS,
        "AKIA12",
        KEY,
        "0a" * 8,
        "0a" * 7,
        "TOKEN: ",
        "secret=",
        "pwd='abcd'",
        "\n\n",
    ]
    fragments += [
        "user=ann",
        "http://a.example",
        "😀é",
        "toKen=" + "x" * 12,
        " ",
        " ",
        " " * 25,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(150)]
    actual = detect_credential_spans(spark, texts, reach=30)
    assert actual == [link_spans_brute_force(text, 30) for text in texts]
    for text, spans in zip(texts, actual):
        span_tuples = [(span["kind"], span["start"], span["end"]) for span in spans]
        assert [
            span for span in span_tuples if span[0] in BASE_PATTERNS
        ] == find_base_spans(text)


def test_redaction_masks_overlaps_once_and_preserves_other_text(spark):
    filler = "word " * 300_000
    secret_rows = [
        (1, f'é token = "{"0a" * 20}" x'),
        (None, f"{ACCESS} {KEY}"),
        (2, filler + ACCESS),
    ]
    masked_rows = [
        (1, 'é token = "[SECRET]" x'),
        (None, "[SECRET] [SECRET]"),
        (2, filler + "[SECRET]"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + secret_rows * 2)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(redacted_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS + masked_rows * 2
    )


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(spark):
    result_df = scan_secrets(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert to_multiset(result_df) == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus):
    expected = Counter()
    for row in corpus.table("documents"):
        spans = find_base_spans(row["text"], whole=True)
        counts = (sum(kind == span[0] for span in spans) for kind in BASE_PATTERNS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[row["doc_id"], *counts, sha256(serialized_spans)] += 1
    assert (
        to_multiset(queries.secret_scan(spark, corpus.folder).drop("spans")) == expected
    )


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'😀 Token = "{"0a" * 8}"': ("assign:2:27,hex:11:27", ""),
        f"api_key:{ACCESS}": ("assign:0:28,access:8:28", ""),
        f"token={'x' * 12} user=ann": ("assign:0:18", ",user:24:27"),
        f"token={'x' * 11}": ("", ""),
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path))
    expected = (
        (n, sha256(base), base + weak) for n, (base, weak) in enumerate(cases.values())
    )
    assert to_multiset(result_df, "doc_id", "base_sha256", "spans") == Counter(expected)
