"""Byte-level BPE using a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pair with the highest score, leftmost first. With each byte mapped
to one character, the negated rank as the score and no normalisation, this is equivalent to the
lowest-rank-first merging that a ``.tiktoken`` file defines. No training is involved.

Pre-tokenization uses the Unicode 16 letter and number classes to match tiktoken, even when the
``regex`` module supports Unicode 17 or 18.
"""

import base64
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tallymill.llm.arrays import batch_by_size
from tallymill.llm.documents import text_or_empty

# Pre-tokenization pattern for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added in Unicode 17 and 18.
_AFTER_UNICODE_16 = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)

# Bytes are mapped to the letters U+0100 to U+01FF, none of which is special to SentencePiece.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {letter: byte for byte, letter in _TO_LETTERS.items()}

# Limits that bound per-task memory. They do not affect the output.
_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64
_BATCH_BYTES = 1 << 21
_BATCH_ROWS = 256

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model in ``.model`` format and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load ``<base64 token> <rank>`` lines. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        fields = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .split()
        )
        tokens = dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
        if sorted(tokens) != list(range(len(fields) // 2)):
            raise ValueError("ranks must count up from 0 without gaps or repeats")
        return cls(
            serialise_model([tokens[rank] for rank in range(len(tokens))]), pattern
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without special tokens or a shuffle.

    Null or empty text yields no tokens, long text is not truncated, and invalid UTF-8 is replaced
    with U+FFFD. Null ids and duplicate rows are preserved. Empty input returns no rows, and other
    columns are ignored.
    """

    def encode_texts(batches: Batches) -> Batches:
        return _encode_batches(batches, tokenizer)

    return _select_texts(docs).mapInArrow(encode_texts, _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, preserving all other columns.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_ids(batches: Batches) -> Batches:
        return _decode_batches(batches, tokenizer)

    df = encoded_df.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", BinaryType())])
    return df.mapInArrow(decode_ids, schema)


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(_encode_batches(batches, tokenizer), tokenizer)

    return _select_texts(docs).mapInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into matches of ``pattern`` under Unicode 16."""
    compiled = regex.compile(pattern)
    # The lookbehind lets the most common characters be rejected without checking every range.
    newer_chars = re.compile(rf"[^\x00-ӿ](?<=[{_AFTER_UNICODE_16}])")

    def split(text: str) -> list[str]:
        if text.isascii() or not newer_chars.search(text):
            return compiled.findall(text, concurrent=False)
        masked_text = newer_chars.sub("￿", text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(masked_text)
        ]

    return split


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise ``tokens`` as a ``ModelProto`` message, using each token's rank as its id."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("a byte-level vocabulary must hold every single byte")
    # Field numbers and constants from sentencepiece_model.proto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type = 3
    bpe = 2
    vocab_size = 4
    unk_id = 40
    bos_id = 41
    eos_id = 42
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        {piece: _bytes_to_letters(token), score: float(-rank)}
        for rank, token in enumerate(tokens)
    ]
    entries.append({piece: "<unk>", piece_type: unknown})
    special_ids = {unk_id: len(tokens), bos_id: -1, eos_id: -1}
    disabled_options = {
        add_dummy_prefix: 0,
        remove_extra_whitespaces: 0,
        escape_whitespaces: 0,
    }
    specs = {
        trainer_spec: {model_type: bpe, vocab_size: len(entries)} | special_ids,
        normalizer_spec: {name: "identity"} | disabled_options,
    }
    return b"".join(
        _encode_message({pieces: entry}) for entry in entries
    ) + _encode_message(specs)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _encode_batches(batches: Batches, tokenizer: Tokenizer) -> Batches:
    pre_tokenize = build_pre_tokenizer(tokenizer.pattern)
    lookup_ids = _PreTokenCache(
        SentencePieceProcessor(model_proto=tokenizer.model)
    ).__getitem__
    for batch in batches:
        texts = (text.as_py().decode(errors="replace") for text in batch["text"])
        encoded = (b"".join(map(lookup_ids, pre_tokenize(text))) for text in texts)
        row_offset = 0
        for rows in batch_by_size(encoded, len, _BATCH_BYTES):
            ids = np.frombuffer(b"".join(rows), np.int32)
            offsets = np.cumsum([0, *map(len, rows)]) // ids.itemsize
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            doc_ids = batch["doc_id"].slice(row_offset, len(rows))
            yield pa.record_batch({"doc_id": doc_ids, "token_ids": id_lists})
            row_offset += len(rows)


def _decode_batches(batches: Batches, tokenizer: Tokenizer) -> Batches:
    model = SentencePieceProcessor(model_proto=tokenizer.model)
    pieces = model.id_to_piece(list(range(model.unk_id())))
    vocab = pa.array([piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces])
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            id_lists = rows["token_ids"]
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            offsets = np.cumsum([0, *lengths], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
            yield rows.append_column("decoded", pc.binary_join(tokens, b""))


class _PreTokenCache(dict):
    """A bounded cache mapping each pre-token to its packed 32-bit token ids."""

    def __init__(self, model: SentencePieceProcessor):
        self._model, self._unknown = model, model.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_letters(pre_token.encode())
        # A pre-token in the vocabulary uses its own id, even if no merge sequence produces it.
        piece_id = self._model.piece_to_id(piece)
        ids = self._model.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = array("i", ids).tobytes()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            if len(self) >= _PRE_TOKEN_CACHE_SIZE:
                self.clear()
            self[pre_token] = packed
        return packed


def _bytes_to_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _encode_message(fields: dict[int, int | float | str | dict]) -> bytes:
    """Encode a mapping of field numbers to values in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value % 2**64)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = (
                value.encode() if isinstance(value, str) else _encode_message(value)
            )
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
