"""Small array routines that tasks use to work on many rows at once within bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The base of the rolling hash. It is odd, and so has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], enough: int
) -> Iterator[list[Item]]:
    """Consecutive ``items`` in lists, each closed as soon as its sizes add up to ``enough``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += size(item)
        if total >= enough:
            yield group
            group, total = [], 0
    if group:
        yield group


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches begins when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, laid end to end."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def hash_slices(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit polynomial hash of ``symbols[start:end]`` for each start and end."""
    terms = np.full(len(symbols) + 1, _BASE, np.uint64).cumprod()
    terms[1:] *= symbols
    sums = terms.cumsum()
    scales = np.full(len(symbols), _INVERSE_BASE, np.uint64).cumprod()
    return (sums[ends] - sums[starts]) * scales[starts]


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of every stretch of ``length`` consecutive symbols."""
    return hash_slices(symbols, slice(len(symbols) - length + 1), slice(length, None))


def rows_to_binary(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """The rows of a contiguous matrix as byte strings, without a copy, for Arrow to compare."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.FixedSizeBinaryArray.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix)]
    )
