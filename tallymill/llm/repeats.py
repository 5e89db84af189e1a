"""Find duplicate text windows by co-locating equal ones, so that each task compares only a few.

A window is a fixed number of consecutive units (bytes or words) in one document. A
``Method`` assigns each window an anchor: a blocking key derived only from its content. Equal
windows therefore share an anchor, as do most adjacent windows, which are shuffled together as one
segment. The algorithm is:

1. Count the segments per anchor without shuffling text, and drop anchors that occur only once.
2. Shuffle the remaining segments' text by anchor, and compare it exactly using the strategy.
3. Split skewed anchors into chunks of bounded size. A first occurrence within a chunk may still
   have a duplicate in another, so only those windows get another pass with more selective anchors.
4. In the last pass, use hashes of whole windows as anchors, and replicate each anchor's first
   segment to all of its chunks.

Hashes only select candidates. Nothing is removed without an exact text comparison.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.arrays import start_offsets, batch_by_size, ranges
from tallymill.llm.documents import (
    KEY,
    join_findings,
    document_key,
    store,
    text_or_empty,
)
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import release

# Batch sizes that bound per-task memory. They do not affect the result.
_BLOCK_WINDOWS = 1 << 16
_COMPARED_WINDOWS = 1 << 12
_BATCH_ROWS = 256

_LONG = pa.int64()
_BYTES = pa.binary()
_FLAG = pa.bool_()
_POSITION_FIELDS = {KEY: _BYTES, "start": _LONG, "windows": _LONG}
_ANCHORS_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"offset": _LONG, "anchor": _LONG, "sightings": _LONG}
)
_SEGMENTS_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"anchor": _LONG, "chunks": _LONG, "leads": _FLAG, "data": _BYTES}
)
_MATCH_RESULTS_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"verdict": pa.string(), "data": _BYTES}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": _LONG, "end": _LONG}))
_TRIMMED_SCHEMA = pa.schema(
    {"doc_id": _LONG, "units": _LONG, "spans": _SPANS_TYPE, "kept": _BYTES}
)

_LATER_COPY = "later copy"
_FIRST_COPY = "first copy"
_UNDECIDED = "undecided"

Batches = Iterator[pa.RecordBatch]


class Piece(NamedTuple):
    """A run of consecutive windows in a document, beginning at unit ``start``, with their text."""

    anchor: int
    chunk: int
    doc_key: bytes
    start: int
    windows: int
    chunks: int
    data: bytes


class Method(Protocol):
    """Interface for tokenizing text into units, and for anchoring and comparing windows."""

    width: int
    depths: int

    def bounds(self, data: bytes) -> tuple[Sequence[int], Sequence[int]]:
        """Return the start and exclusive end byte offsets of each unit."""

    def symbols(self, data: bytes) -> np.ndarray:
        """Encode each unit as an unsigned integer. Equal units always get the same value."""

    def anchors(self, symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether that anchor's run may have internal duplicates."""

    def rank(self, segment: Piece) -> object:
        """Return an ordering key, equal for two segments if neither precedes the other."""

    def compare(self, segments: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over all windows: has an earlier duplicate, and has any duplicate."""


def remove_duplicate_spans(
    docs: DataFrame, method: Method, keep_first: bool, chunk_pieces: int
) -> DataFrame:
    """Return each row's ``doc_id``, length in ``units``, removed ``spans`` and ``kept`` bytes."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key(),
        text_or_empty().cast("binary").alias("data"),
    )
    fragments = texts.select(KEY, F.lit(0).cast("long").alias("offset"), "data")
    pass_results = []
    for depth in range(method.depths):
        pass_results.append(_find_duplicates(fragments, method, depth, chunk_pieces))
        undecided = pass_results[-1].where(F.col("verdict") == _UNDECIDED)
        fragments = undecided.select(KEY, F.col("start").alias("offset"), "data")
        if fragments.isEmpty():
            break

    verdicts_to_remove = [_LATER_COPY] if keep_first else [_LATER_COPY, _FIRST_COPY]
    end = (F.col("start") + F.col("windows") + (method.width - 1)).alias("end")
    duplicate_spans = store(
        reduce(DataFrame.unionByName, pass_results)
        .where(F.col("verdict").isin(verdicts_to_remove))
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", end))).alias("covered"))
    )
    release(*pass_results)
    return _map_batches(
        join_findings(texts, duplicate_spans).drop(KEY),
        partial(_trim, method),
        _TRIMMED_SCHEMA,
    )


def _find_duplicates(
    fragments: DataFrame, method: Method, depth: int, chunk_pieces: int
) -> DataFrame:
    """Return materialized match results for the windows whose anchor occurs more than once."""
    is_last = depth == method.depths - 1
    anchors = store(
        _map_batches(fragments, partial(_anchor, method, depth), _ANCHORS_SCHEMA)
    )
    position = F.struct(KEY, "start")
    repeated_anchors = store(
        anchors.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("sightings"),
            *[F.min(position).alias("first")] * is_last,
        )
        .where("sightings > 1")
    )
    num_chunks = F.ceil(F.col("sightings") / chunk_pieces).alias("chunks")
    should_replicate = (position == F.col("first") if is_last else F.lit(False)).alias(
        "leads"
    )
    candidates = store(
        skew_aware_join(anchors.drop("sightings"), repeated_anchors, ["anchor"])
        .groupBy(KEY, "offset")
        .agg(
            F.collect_set(
                F.struct("start", "windows", "anchor", num_chunks, should_replicate)
            ).alias("pieces")
        )
    )
    release(anchors, repeated_anchors)

    assigned_chunk = F.array(F.pmod(F.xxhash64(KEY, "start"), F.col("chunks")))
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    with_text = skew_aware_join(
        fragments, candidates, [KEY, "offset"], crowded=lambda: None
    )
    segments = (
        _map_batches(with_text, partial(_cut, method), _SEGMENTS_SCHEMA)
        .withColumn(
            "chunk",
            F.explode(F.when(F.col("leads"), all_chunks).otherwise(assigned_chunk)),
        )
        .select(*Piece._fields)
        .repartition("anchor", "chunk")
        .sortWithinPartitions("anchor", "chunk", KEY, "start")
    )
    results = store(
        _map_batches(segments, partial(_judge, method, is_last), _MATCH_RESULTS_SCHEMA)
    )
    release(candidates)
    return results


def _map_batches(df: DataFrame, transform: partial, schema: pa.Schema) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, showing the wrapped function's name in query plans."""
    transform.__name__ = transform.func.__name__
    return df.mapInArrow(transform, from_arrow_schema(schema))


def _anchor(method: Method, depth: int, batches: Batches) -> Batches:
    """Emit one row per segment of each fragment, with its anchor and position but no text."""

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        for row_idx, data in enumerate(batch["data"]):
            symbols = method.symbols(data.as_py())
            for block_start in range(
                0, len(symbols) - method.width + 1, _BLOCK_WINDOWS
            ):
                yield row_idx, block_start, symbols[
                    block_start : block_start + _BLOCK_WINDOWS + method.width - 1
                ]

    for batch in batches:
        offsets = batch["offset"].to_numpy()
        for group in batch_by_size(
            iter_blocks(batch), lambda block: len(block[2]), _BLOCK_WINDOWS
        ):
            block_rows, block_starts, symbols = zip(*group)
            block_idx, start, num_windows, anchor, may_repeat = _find_anchor_runs(
                method, depth, symbols
            )
            row_idx = np.array(block_rows)[block_idx]
            start += offsets[row_idx] + np.array(block_starts)[block_idx]
            columns = [
                batch[KEY].take(row_idx),
                start,
                num_windows,
                offsets[row_idx],
                anchor,
                1 + may_repeat,
            ]
            yield pa.record_batch(columns, schema=_ANCHORS_SCHEMA)


def _find_anchor_runs(
    method: Method, depth: int, blocks: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each segment's block index, first window, window count, anchor and may-repeat flag."""
    lengths = np.array([len(block) for block in blocks])
    block_starts = start_offsets(lengths)
    block_ends = block_starts + lengths - method.width + 1
    anchors, may_repeat = method.anchors(np.concatenate(blocks), depth)

    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    is_boundary[block_starts] = is_boundary[block_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    # Split runs longer than the window width, which occur only in periodic text.
    segments_per_run = -(-np.diff(boundaries) // method.width)
    starts = np.repeat(boundaries[:-1], segments_per_run) + method.width * ranges(
        0, segments_per_run
    )
    block_idx = np.searchsorted(block_starts, starts, side="right") - 1
    columns = (
        block_idx,
        starts - block_starts[block_idx],
        np.diff(starts, append=len(anchors)),
        anchors[starts].view(np.int64),
        np.logical_or.reduceat(may_repeat, starts),
    )
    within_one_block = starts < block_ends[block_idx]
    return tuple(column[within_one_block] for column in columns)


def _cut(method: Method, batches: Batches) -> Batches:
    """Extract the candidate segments of each fragment, along with their text."""
    for fragments in _iter_row_batches(batches):
        segments = []
        for fragment in fragments:
            data = fragment["data"]
            starts, ends = method.bounds(data)
            for segment in fragment["pieces"]:
                first_unit = segment["start"] - fragment["offset"]
                last_unit = first_unit + segment["windows"] + method.width - 2
                text = data[starts[first_unit] : ends[last_unit]]
                segments.append(segment | {KEY: fragment[KEY], "data": text})
        yield pa.RecordBatch.from_pylist(segments, _SEGMENTS_SCHEMA)


def _judge(method: Method, is_last: bool, batches: Batches) -> Batches:
    """Classify segments several chunks at a time. Input must be sorted by chunk and position."""
    segments = (Piece(**row) for rows in _iter_row_batches(batches) for row in rows)
    chunks = (
        _group_by_text(chunk)
        for _, chunk in groupby(segments, attrgetter("anchor", "chunk"))
    )

    def estimate_size(chunk: list[list[Piece]]) -> int:
        return sum(copies[0].windows + len(copies) for copies in chunk)

    for group in batch_by_size(chunks, estimate_size, _COMPARED_WINDOWS):
        results = list(
            _compare_text_groups(
                method, is_last, [copies for chunk in group for copies in chunk]
            )
        )
        if results:
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=_MATCH_RESULTS_SCHEMA
            )


def _group_by_text(chunk: Iterable[Piece]) -> list[list[Piece]]:
    """Group segments by text. Keep at most two identical rows, enough to detect a duplicate."""
    by_text: dict[bytes, list[Piece]] = {}
    for segment in chunk:
        copies = by_text.setdefault(segment.data, [])
        if len(copies) < 2 or segment != copies[-1]:
            copies.append(segment)
    return list(by_text.values())


def _compare_text_groups(
    method: Method, is_last: bool, text_groups: list[list[Piece]]
) -> Iterator[tuple]:
    """Compare the first segment of each text group and yield match results for the whole group."""
    is_later_copy, has_duplicate = method.compare([copies[0] for copies in text_groups])
    window_counts = np.array([copies[0].windows for copies in text_groups])
    has_duplicate |= np.repeat(
        [len(copies) > 1 for copies in text_groups], window_counts
    )
    group_starts = start_offsets(window_counts)

    first_copies = []
    for copies in text_groups:
        first_rank = method.rank(copies[0])
        first_copies.append(
            dict.fromkeys(
                segment for segment in copies if method.rank(segment) == first_rank
            )
        )
        for segment in copies:
            if segment not in first_copies[-1]:
                yield segment.doc_key, segment.start, segment.windows, _LATER_COPY, None

    change_points = np.flatnonzero(np.diff(is_later_copy) | np.diff(has_duplicate)) + 1
    boundaries = np.union1d(change_points, [*group_starts, len(is_later_copy)])
    group_indices = np.searchsorted(group_starts, boundaries, side="right") - 1
    for group_idx, (run_start, run_end) in zip(
        group_indices.tolist(), pairwise(boundaries.tolist())
    ):
        first_unit = run_start - int(group_starts[group_idx])
        num_windows = run_end - run_start
        for segment in first_copies[group_idx]:
            position = segment.doc_key, segment.start + first_unit, num_windows
            if has_duplicate[run_start]:
                yield *position, (
                    _LATER_COPY if is_later_copy[run_start] else _FIRST_COPY
                ), None
            if segment.chunks > 1 and not is_later_copy[run_start] and not is_last:
                starts, ends = method.bounds(segment.data)
                last_unit = first_unit + num_windows + method.width - 2
                yield *position, _UNDECIDED, segment.data[
                    starts[first_unit] : ends[last_unit]
                ]


def _trim(method: Method, batches: Batches) -> Batches:
    """Merge each document's overlapping or adjacent duplicate spans and remove them from its text."""
    for docs in _iter_row_batches(batches):
        for doc in docs:
            spans = []
            for span in doc["covered"] or ():
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            data = doc["data"]
            starts, ends = method.bounds(data)
            slice_starts = [0, *(ends[span["end"] - 1] for span in spans)]
            slice_ends = [*(starts[span["start"]] for span in spans), len(data)]
            trimmed = b"".join(
                data[start:end] for start, end in zip(slice_starts, slice_ends)
            )
            doc.update(units=len(starts), spans=spans, kept=trimmed)
        yield pa.RecordBatch.from_pylist(docs, _TRIMMED_SCHEMA)


def _iter_row_batches(batches: Batches) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS).to_pylist()
