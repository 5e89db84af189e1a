"""Detect and redact multi-part credentials, such as a username, password and host.

Strong patterns are always reported. Weak patterns (a short password, a username or a host) are
common in harmless text, so they are reported only if a complementary match occurs nearby in the
same scope. A scope ends at a blank line or at a ``[section]`` heading.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.documents import (
    KEY,
    join_findings,
    join_sparse_findings,
    document_key,
    pack_rows,
    store,
    text_or_empty,
)
from tallymill.runtime.scratch import release


class SecretPattern(NamedTuple):
    """A regex for one credential component. The span is its single group, or else the full match.

    A pattern with ``needs`` is weak: it requires a nearby match of one of those kinds. Patterns
    must behave the same in RE2, which prefilters the texts, and ``re``, which finds the offsets.
    """

    kind: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{2,252}(?::[0-9]{2,5})?"
_LOGIN = r"[A-Za-z0-9._%+-]{1,64}"
_PASSWORD_KINDS = ("assign", "password", "url_password")

# This order breaks ties between spans with the same start offset.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([a-z0-9+/_.=-]+)",
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
    SecretPattern(
        "key", r"[A-Za-z0-9+/]{32,}={0,2}", needs=("access", "session", "client")
    ),
    SecretPattern(
        "password",
        rf"""(?i)(?:password|passwd|passphrase|pwd|_pass|secret){_ASSIGNMENT}([^\s"',;]{{4,}})""",
        needs=("access", "session", "client", "user", "url", "host"),
    ),
    SecretPattern(
        "url_password", rf"://(?:{_LOGIN})?:([^\s/@]{{1,128}})@", needs=("url",)
    ),
    SecretPattern(
        "session", r"\bASIA[A-Z0-9]{16}\b", needs=("key", "assign", "password")
    ),
    SecretPattern(
        "client",
        rf"(?i)(?:client|app|account|tenant)[_-]?(?:s?id|name){_ASSIGNMENT}([a-z0-9._-]{{4,}})",
        needs=("key", "assign", "password"),
    ),
    SecretPattern(
        "user",
        rf"(?i)(?:user(?:[\x20_]?(?:name|id))?|login|\buid){_ASSIGNMENT}([a-z0-9._@-]{{2,}})",
        needs=_PASSWORD_KINDS,
    ),
    SecretPattern(
        "url_user", rf"://({_LOGIN}):[^\s/@]{{1,128}}@", needs=("url_password",)
    ),
    SecretPattern("url", rf"://(?:[^\s/@]{{1,200}}@)?({_HOST})", needs=_PASSWORD_KINDS),
    SecretPattern(
        "host",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z+]+://|({_HOST}))",
        needs=_PASSWORD_KINDS,
    ),
)

_INT = pa.int32()
_OFFSET_FIELDS = dict.fromkeys(("start", "end", "value_start", "value_end"), _INT)
_CANDIDATES_SCHEMA = pa.schema(
    {KEY: pa.binary(), "scope": _INT, **_OFFSET_FIELDS, "rank": _INT}
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 200,
    whole: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then pattern order.

    A span has a ``kind``, a ``start`` and an ``end`` in code points (end exclusive). A weak span
    also has ``linked_to``, the start of the nearest complementary match (the earlier one on ties).
    That match must be in the same scope, non-overlapping and at most ``reach`` characters away.
    Matches of each kind are leftmost and non-overlapping; those below ``min_length`` are dropped.

    For kinds listed in ``whole``, the span covers the full match: ``token = value``, not just the
    value. Lengths and distances are always measured on the value, so the same matches are reported.

    Null or empty texts have no spans, and long texts are not truncated. Null ids are preserved, and
    duplicate rows get the same spans. Empty input returns no rows. Other columns are ignored.
    """
    scanned = join_findings(
        docs.select("doc_id", document_key()),
        _find_secret_spans(docs, patterns, reach, whole),
    )
    return scanned.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 200,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` detects in ``text`` with ``mask``.

    All rows and columns are preserved. Texts with no findings, including nulls, are unchanged.
    """

    def mask_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not segments:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*segments, text[cursor:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and mask_spans(text, text_spans) for text, text_spans in pairs],
            pa.string(),
        )

    text_to_redact = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text"))
    text = F.coalesce(redact(text_to_redact, "spans"), "row.text")
    scanned = join_sparse_findings(
        pack_rows(docs), _find_secret_spans(docs, patterns, reach)
    )
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_secret_spans(
    docs: DataFrame,
    patterns: Sequence[SecretPattern],
    reach: int,
    whole: Sequence[str] = (),
) -> DataFrame:
    """Find and materialize the secret spans per document, omitting documents with none."""
    kind = F.lit([pattern.kind for pattern in patterns])[F.col("rank")]
    needs = F.array(
        *(F.lit(list(pattern.needs)).cast("array<string>") for pattern in patterns)
    )
    candidates = store(_find_candidates(docs, patterns, whole).distinct())
    matches = candidates.withColumns({"kind": kind, "needs": needs[F.col("rank")]})

    def explode_bins(margin: int) -> Column:
        bounds = (F.col("value_start") - margin, F.col("value_end") + margin)
        return F.explode(
            F.sequence(*(F.floor(bound / (reach + 1)) for bound in bounds))
        ).alias("cell")

    # Range join, binned by text offset to avoid comparing every pair of matches in a long scope.
    weak_matches = matches.where(F.size("needs") > 0).select("*", explode_bins(reach))
    other_matches = matches.select(
        KEY, "scope", F.struct("kind", *_OFFSET_FIELDS).alias("other"), explode_bins(0)
    )
    gap = F.expr(
        "greatest(other.value_start - value_end, value_start - other.value_end)"
    )
    span_cols = ["start", "rank", "end", "kind"]
    linked_matches = (
        weak_matches.join(other_matches, [KEY, "scope", "cell"])
        .where(gap.between(0, reach) & F.array_contains("needs", F.col("other.kind")))
        .groupBy(KEY, *span_cols)
        .agg(F.min(F.struct(gap, "other.start"))["start"].alias("linked_to"))
    )
    strong_matches = matches.where(F.size("needs") == 0).select(KEY, *span_cols)
    sorted_spans = F.sort_array(F.collect_list(F.struct(*span_cols, "linked_to")))
    spans = store(
        linked_matches.unionByName(strong_matches, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            )
        )
    )
    release(candidates)
    return spans


def _find_candidates(
    docs: DataFrame, patterns: Sequence[SecretPattern], whole: Sequence[str]
) -> DataFrame:
    """Return every pattern match with its scope and ``rank``, the index into ``patterns``."""
    regexes = [re.compile(pattern.pattern, re.ASCII) for pattern in patterns]
    scope_end = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")

    def iter_matches(batch: pa.RecordBatch) -> Iterator[tuple]:
        for rank, (pattern, regex) in enumerate(zip(patterns, regexes)):
            hits = batch.filter(
                pc.match_substring_regex(batch["text"], pattern.pattern)
            )
            for key, text in zip(
                hits[KEY].to_pylist(), (text.as_py() for text in hits["text"])
            ):
                boundaries = [boundary.start() for boundary in scope_end.finditer(text)]
                for match in regex.finditer(text):
                    start, end = match.span(regex.groups)
                    if end - start >= pattern.min_length:
                        span = match.span() if pattern.kind in whole else (start, end)
                        yield key, bisect_right(
                            boundaries, start
                        ), *span, start, end, rank

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := [list(column) for column in zip(*iter_matches(batch))]:
                yield pa.record_batch(columns, schema=_CANDIDATES_SCHEMA)

    texts = docs.select(
        document_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(scan_batches, from_arrow_schema(_CANDIDATES_SCHEMA))
