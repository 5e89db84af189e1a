"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

The longest previous factor at a position is the longest substring that starts both there and at an
earlier position. In suffix order, that earlier position is the nearest smaller value on one side or
the other (Crochemore and Ilie, Information Processing Letters 106, 2008).

No global suffix array is built. Suffixes are partitioned by the minimizer of their leading bytes,
which co-locates those with a long enough common prefix, and each task builds the arrays for its own
partition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallymill.llm.arrays import start_offsets, ranges, rolling_hashes, rows_to_binary
from tallymill.llm.repeats import Piece, remove_duplicate_spans

_SUFFIX_BATCH_SIZE = 2048


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    chunk_pieces: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then by offset; different texts with the
    same id have an arbitrary but deterministic order. Substrings may overlap but never span
    documents, and are matched against the original input. If ``keep_first`` is false, the first
    occurrence is removed too. ``chunk_pieces`` limits how many segments are compared at once and
    does not affect the result.

    Returns, for every row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 offsets,
    end exclusive) and the remaining bytes ``kept``, which may contain partial characters. A null
    text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are
    searched in full. Duplicate rows match each other, but none of them counts as earlier. Empty
    input returns no rows, and extra columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    trimmed = remove_duplicate_spans(
        docs, _SuffixSorting(min_bytes), keep_first, chunk_pieces
    )
    return trimmed.withColumnRenamed("units", "n_bytes")


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes.

    Returns the sort order and the longest common prefix (LCP) array, which holds how many of those
    bytes each suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(text, prefix_length)[starts]
    order = pc.sort_indices(rows_to_binary(prefixes)).to_numpy().view(np.int64)
    lcp = np.zeros(len(order), np.int32)
    for batch_start in range(0, len(order) - 1, _SUFFIX_BATCH_SIZE):
        batch = prefixes[order[batch_start : batch_start + _SUFFIX_BATCH_SIZE + 1]]
        mismatches = np.ones((len(batch) - 1, prefix_length + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :prefix_length])
        lcp[batch_start + 1 : batch_start + len(batch)] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LPF length and the index of its source suffix for each suffix in sorted order.

    ``positions`` holds each suffix's position in the corpus, and ``lcp`` is the LCP array. Factors
    shorter than ``min_length`` are reported as 0, and their source index is undefined.
    """
    left_length, left_source = _match_with_previous_smaller(positions, lcp, min_length)
    reversed_lcp = np.roll(lcp[::-1], 1)
    right_length, right_source = _match_with_previous_smaller(
        positions[::-1], reversed_lcp, min_length
    )
    right_length = right_length[::-1]
    right_source = len(positions) - 1 - right_source[::-1]
    return np.maximum(left_length, right_length), np.where(
        left_length >= right_length, left_source, right_source
    )


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and index of each suffix's nearest predecessor with a smaller position.

    Uses a sparse table whose level k holds the minima over the preceding 2^k suffixes, so that the
    backward search is vectorized across all suffixes, halving the stride at each step.
    """

    def build_next_level(minima: np.ndarray, stride: int) -> np.ndarray:
        return np.concatenate(
            (minima[:stride], np.minimum(minima[stride:], minima[:-stride]))
        )

    levels = [(1, np.concatenate(([-1], positions[:-1])), lcp)]
    while levels[-1][2].max() >= min_length:
        stride, min_position, min_lcp = levels[-1]
        levels.append(
            (
                2 * stride,
                build_next_level(min_position, stride),
                build_next_level(min_lcp, stride),
            )
        )

    cursor = np.arange(len(positions))
    length = lcp.copy()
    for stride, min_position, min_lcp in reversed(levels):
        active = np.flatnonzero(min_position[cursor] >= positions)
        length[active] = np.minimum(length[active], min_lcp[cursor[active]])
        cursor[active] -= stride
    length = np.minimum(length, lcp[cursor])
    return np.where(length >= min_length, length, 0), cursor - 1


@dataclass(frozen=True)
class _SuffixSorting:
    """Suffix array implementation of ``repeats.Method`` for byte windows."""

    width: int
    depths = 3

    def bounds(self, data: bytes) -> tuple[range, range]:
        return range(len(data)), range(1, len(data) + 1)

    def symbols(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.uint8)

    def anchors(self, symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute minimizers over k-grams covering a third, most or all of a window, by ``depth``."""
        num_kgrams = 1 + (2 * self.width // 3, self.width // 12, 0)[depth]
        hashes = minimizers = rolling_hashes(symbols, self.width - num_kgrams + 1)
        num_covered = 1
        while num_covered < num_kgrams:
            stride = min(num_covered, num_kgrams - num_covered)
            minimizers = np.minimum(minimizers[stride:], minimizers[:-stride])
            num_covered += stride
        # A run can contain duplicates only if its minimizer persists after a k-gram with the same
        # hash leaves the window.
        return minimizers, np.append(
            hashes[: len(minimizers) - 1] == minimizers[1:], False
        )

    def rank(self, segment: Piece) -> tuple[bytes, int]:
        return segment.doc_key, segment.start

    def compare(self, segments: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
        text = self.symbols(b"".join(segment.data for segment in segments))
        window_counts = np.array([segment.windows for segment in segments])
        starts = ranges(
            start_offsets(np.array([len(segment.data) for segment in segments])),
            window_counts,
        )
        doc_ranks = {
            key: n
            for n, key in enumerate(sorted({segment.doc_key for segment in segments}))
        }
        positions = np.array(
            [doc_ranks[segment.doc_key] << 32 | segment.start for segment in segments]
        )

        order, lcp = sort_suffixes(text, starts, self.width)
        length, source = longest_previous_factors(
            ranges(positions, window_counts)[order], lcp, self.width
        )
        is_later_copy, is_source = np.zeros((2, len(order)), bool)
        is_later_copy[order[length > 0]] = True
        is_source[order[source[length > 0]]] = True
        return is_later_copy, is_later_copy | is_source
