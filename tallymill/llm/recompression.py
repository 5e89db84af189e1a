"""Cross-document passage deduplication using recompression (Jeż, JACM 2016).

Recompression merges words into progressively longer symbols in alternating phases: one compresses
each run of a repeated symbol, the next each pair of a "left" and a "right" symbol. Identical
passages are parsed the same way wherever they occur, except near their boundaries, so they share
the long symbols in their interior.

A symbol's name is a hash of the names it replaces, and its side is one bit of a hash of its name.
Names are therefore consistent across tasks, and no dictionary has to be shuffled between phases.
Each window is anchored at a high-level symbol determined by its own words. Spark counts these
anchors across the corpus, and windows that share one are then compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tallymill.llm.arrays import (
    start_offsets,
    ranges,
    rolling_hashes,
    rows_to_binary,
    hash_slices,
)
from tallymill.llm.documents import ID_BYTES
from tallymill.llm.repeats import Piece, remove_duplicate_spans


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, chunk_pieces: int = 512
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input. Repeats within one id are kept, so duplicate rows do not affect each other. Null
    ids sort last. ``chunk_pieces`` limits the number of segments compared at once and does not
    change the result.

    Returns, for each row: ``doc_id``, ``n_words``, the maximal removed ``spans`` (zero-based word
    offsets, end exclusive) and the remaining ``text`` with its original whitespace. Null text is
    treated as empty, text shorter than ``min_words`` is unchanged, and long text is searched in
    full. Empty input returns no rows, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    deduped_df = remove_duplicate_spans(
        docs, _Recompression(min_words), True, chunk_pieces
    )
    return deduped_df.selectExpr(
        "doc_id", "units AS n_words", "spans", "string(kept) AS text"
    )


class Symbols(NamedTuple):
    """Symbols with their lengths in words and the context range [low, high) each depends on.

    Wherever the same context words occur, they produce the same symbol at the same relative offset.
    """

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each phase's new symbols with at most ``max_context`` context words."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, np.ones_like(positions), positions, positions + 1)
    yield level
    for phase in count():
        starts, name, first, last = (
            _find_pairs(level.name, phase) if phase % 2 else _find_runs(level.name)
        )
        # Pad with sentinels so that symbols depending on anything past either end exceed the limit.
        low = np.concatenate(([-max_context], level.low), dtype=np.int32)[first + 1]
        high = np.concatenate((level.high, [len(words) + max_context]), dtype=np.int32)[
            last
        ]
        length = np.add.reduceat(level.length, starts)
        within_limit = high - low <= max_context
        if not within_limit.any():
            return
        new_indices = np.flatnonzero(within_limit & (length > level.length[starts]))
        level = Symbols(name, length, low, high)
        yield Symbols(*(column[new_indices] for column in level))


def interior_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return, for each window, the signature of one high-level symbol determined by its words.

    A signature hashes a symbol together with its context words. A symbol is high-level if it spans
    at least a tenth of a window and its context at least a third, which is too long to recur by
    chance. The one with the smallest context is chosen, because it anchors the most windows.
    """
    n_windows = len(words) - width + 1
    name, length, low, high = map(np.concatenate, zip(*recompress(words, width)))
    context_size = high - low
    priority_bits = (2 * width).bit_length()
    is_high_level = (length >= width // 10) & (context_size >= width // 3)
    priority = np.where(is_high_level, 2 * width - context_size, context_size).astype(
        np.uint64
    )
    signature = _combine_hashes(name, hash_slices(words, low, high))
    score = priority << (64 - priority_bits) | signature >> priority_bits

    # Each symbol applies to a range of windows, which is covered by two power-of-two intervals.
    first = np.maximum(high - width, 0)
    end = np.minimum(low + 1, n_windows)
    exponent = np.frexp(end - first)[1] - 1
    sparse_table = np.zeros((width.bit_length(), n_windows), np.uint64)
    for start in (first, end - (1 << exponent)):
        np.maximum.at(sparse_table.reshape(-1), exponent * n_windows + start, score)
    for row in reversed(range(len(sparse_table) - 1)):
        half = 1 << row
        np.maximum(sparse_table[row], sparse_table[row + 1], out=sparse_table[row])
        np.maximum(
            sparse_table[row, half:],
            sparse_table[row + 1, :-half],
            out=sparse_table[row, half:],
        )
    return sparse_table[0]


def _find_runs(names: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each run's start index and name, and the first and last symbol indices it depends on."""
    starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    run_lengths = np.diff(starts, append=len(names))
    new_names = names[starts]
    repeated = np.flatnonzero(run_lengths > 1)
    new_names[repeated] = _combine_hashes(
        new_names[repeated], run_lengths[repeated].astype(np.uint64)
    )
    return starts, new_names, starts - 1, starts + run_lengths


def _find_pairs(names: np.ndarray, phase: int) -> tuple[np.ndarray, ...]:
    """Find left-right symbol pairs, returning the same fields as ``_find_runs``.

    A left symbol depends on the next symbol, and a right symbol on the previous one.
    """
    is_left = _combine_hashes(names, np.uint64(phase << 32)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    new_names = names[starts]
    paired = np.flatnonzero(is_pair_start[starts])
    new_names[paired] = _combine_hashes(new_names[paired], names[starts[paired] + 1])
    last = starts + is_left[starts]
    return starts, new_names, last - 1, last


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes using the multipliers of the SplitMix64 generator."""
    mixed = first * 0xBF58476D1CE4E5B9 + second
    return (mixed ^ mixed >> 29) * 0x94D049BB133111EB


@dataclass(frozen=True)
class _Recompression:
    """The ``repeats.Method`` for sliding windows of words."""

    width: int
    depths = 2

    def bounds(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b" " + data + b" ", np.uint8)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        return boundaries[::2], boundaries[1::2]

    def symbols(self, data: bytes) -> np.ndarray:
        words = data.split()
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def anchors(self, symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        anchors = (interior_anchors, rolling_hashes)[depth](symbols, self.width)
        return anchors, np.zeros(len(anchors), bool)

    def rank(self, segment: Piece) -> bytes:
        return segment.doc_key[:ID_BYTES]

    def compare(self, segments: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
        words = list(chain.from_iterable(segment.data.split() for segment in segments))
        word_ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
        window_counts = np.array([segment.windows for segment in segments])
        starts = ranges(start_offsets(window_counts + self.width - 1), window_counts)
        windows = rows_to_binary(sliding_window_view(word_ids, self.width)[starts])
        window_ids = windows.dictionary_encode().indices.to_numpy()

        rank_index = {
            rank: i for i, rank in enumerate(sorted(set(map(self.rank, segments))))
        }
        doc_ranks = np.repeat(
            [rank_index[self.rank(segment)] for segment in segments], window_counts
        )
        min_ranks = np.full(len(doc_ranks), len(rank_index))
        np.minimum.at(min_ranks, window_ids, doc_ranks)
        return (
            doc_ranks > min_ranks[window_ids],
            np.bincount(window_ids)[window_ids] > 1,
        )
