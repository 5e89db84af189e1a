"""Tests for SentencePiece-based byte-level BPE, using round trips and tiktoken as a reference."""

import base64
import os
from collections import Counter
from pathlib import Path
from random import Random
from unicodedata import category

import pytest
import tiktoken

from tallymill.llm import bpe, queries
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sha256, table
from tests.support import to_multiset, column, get_physical_plan, records


def load_tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        file_name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "file_name", [queries.VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, file_name):
    rng = Random(12)
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "▁",
        "\ufeff",
        "²",
    ]
    fragments += [
        "<unk>",
        "<|endoftext|>",
        "the",
        "ß",
        "中文",
        "😀",
        "123",
        "...",
        "\x00",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(300)]
    characters = [c for c in map(chr, range(0x40000)) if category(c) != "Cs"]
    texts += [
        "'s".join(characters[n : n + 256]) for n in range(0, len(characters), 256)
    ]
    texts += [generate_text(rng, 200_000), "a" * 20_000, " " * 5_000 + "x"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    tokenizer = bpe.Tokenizer.from_ranks(file_name)
    reference = load_tiktoken_encoding(file_name)
    result = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    actual = Counter(
        (r["doc_id"], tuple(r["token_ids"]), r["decoded"]) for r in records(result)
    )
    filled_rows = ((doc_id, text or "") for doc_id, text in rows)
    expected = Counter(
        (n, tuple(reference.encode_ordinary(text)), text.encode())
        for n, text in filled_rows
    )
    assert [doc_id for doc_id, _, _ in (actual - expected) + (expected - actual)] == []


def test_round_trip_matches_encode_then_decode_and_uses_one_python_worker(spark):
    tokenizer = bpe.Tokenizer.from_ranks(queries.VOCABULARY)
    docs = documents(spark, EDGE_CASE_ROWS)
    result = bpe.round_trip(docs, tokenizer)
    assert records(result) == records(
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    )
    assert get_physical_plan(result).count("MapInArrow") == 1
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    tokenizer = bpe.Tokenizer.from_ranks(queries.VOCABULARY)
    ids_df = table(
        spark, zip([None, [], [0], [0, None], [-1], [50256]]), "token_ids array<int>"
    )
    assert column(bpe.decode(ids_df, tokenizer), "decoded") == [
        None,
        b"",
        b"!",
        None,
        None,
        None,
    ]
    assert bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).isEmpty()


def test_rejects_incomplete_vocabulary(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.serialise_model([b"a", b"b", b"ab"])
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        bpe.Tokenizer.from_ranks("ranks", str(tmp_path))


def test_query_matches_tiktoken_without_shuffle(spark, corpus):
    reference = load_tiktoken_encoding(queries.VOCABULARY)
    expected = Counter()
    for row in corpus.table("documents"):
        ids = reference.encode_ordinary(row["text"])
        expected[
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"]),
        ] += 1
    result = queries.byte_bpe(spark, corpus.folder)
    assert to_multiset(result) == expected
    assert "Exchange" not in get_physical_plan(result)
