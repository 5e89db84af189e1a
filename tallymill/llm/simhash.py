"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, VLDB 2018).

The eight bytes of a fingerprint form a ring of segments. If two fingerprints are within Hamming
distance t, there is a starting segment from which every chain of l consecutive segments differs in
at most l * t / 8 bits. This property is used twice. For candidate generation, the first segments of
such a chain can differ in only a few patterns, and the segments that a pattern leaves unchanged
form the blocking key. For filtering, candidate pairs are checked along the chain and pruned as soon
as they exceed its distance threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.arrays import start_offsets, ranges
from tallymill.llm.documents import (
    KEY,
    join_sparse_findings,
    document_key,
    pack_rows,
    store,
    text_or_empty,
)
from tallymill.operators.components import with_component
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import release

_SEED = 42
_SEGMENTS = 8

# Batch sizes that bound per-task memory. They do not affect the result.
_PAIR_BATCH_SIZE = 1 << 19
_HASH_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    indexed_segments: int = 5,
    tile_size: int = 4096,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns, for every row: ``doc_id``, ``doc_key``, ``fingerprint`` (64 bits in a long),
    ``component_id`` (the group's smallest id) and ``is_first``, which flags that id's document.

    A null text is treated as empty, has fingerprint 0 and is matched normally. Long texts are not
    truncated. Null ids sort last. If several texts share the smallest id, one is deterministically
    chosen as first. Duplicate rows get the same result. Empty input returns no rows, and extra
    columns are ignored.

    The last two parameters do not affect the result. Increasing ``indexed_segments`` produces more
    and longer blocking keys: at distance 3, five give 24 keys of 32 bits and seven give 56 keys of
    40 bits. A key with more than ``tile_size`` distinct fingerprints is split across tasks.
    """
    ring_filter = PigeonringFilter(max_distance, indexed_segments)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = store(docs.select("doc_id", document_key(), fingerprint))
    first_doc = F.min(F.struct(KEY, "doc_id")).alias("first")
    fingerprints = store(hashed_docs.groupBy("fingerprint").agg(first_doc))
    members = store(
        with_component(
            fingerprints,
            "fingerprint",
            _find_near_duplicate_edges(fingerprints, ring_filter, tile_size),
        )
    )
    representatives = store(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    labels = store(
        skew_aware_join(members.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
    release(fingerprints, members, representatives)
    return skew_aware_join(hashed_docs, labels, ["fingerprint"]).select(
        *hashed_docs.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first")[KEY] == F.col(KEY)).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Keep only the first row of each ``group_near_duplicates`` group, with all of its columns."""
    row_counts = group_near_duplicates(docs, **kwargs).groupBy(KEY, "is_first").count()
    duplicate_keys = store(row_counts.filter("NOT is_first OR count > 1"))
    deduplicated = join_sparse_findings(pack_rows(docs), duplicate_keys, "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if not repeated_first_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(KEY).orderBy(F.col("row").cast("string"))
        )
        copies = join_sparse_findings(
            pack_rows(docs), repeated_first_keys, "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.unionByName(copies.filter("copy = 1").drop("copy"))
    return deduplicated.select("row.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting
    duplicates. Words are split on ASCII whitespace, and only A to Z are lowercased. A text with
    fewer than ``shingle_words`` words forms a single shingle.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(64, np.uint64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py() or b"") for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


@dataclass(frozen=True)
class PigeonringFilter:
    """Pigeonring filter for a given maximum Hamming distance."""

    max_distance: int
    indexed_segments: int

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < _SEGMENTS
            and 0 < self.indexed_segments <= _SEGMENTS
        ):
            raise ValueError("max_distance must be 0 to 7, and indexed_segments 1 to 8")

    def budget(self, length: int) -> int:
        """Return the Hamming distance threshold for the first ``length`` segments of a chain."""
        return length * self.max_distance // _SEGMENTS

    def probes(self) -> list[tuple[int, int]]:
        """Return the start segment and mask of matching bits for each viable chain prefix."""
        steps = range(self.indexed_segments)
        patterns = [
            differing
            for differing in combinations(steps, self.budget(len(steps)))
            if all(
                n <= self.budget(step + 1) for n, step in enumerate(differing, start=1)
            )
        ]

        def build_mask(start: int, differing: tuple[int, ...]) -> int:
            segments = np.zeros(_SEGMENTS, np.uint8)
            segments[
                [(start + step) % _SEGMENTS for step in steps if step not in differing]
            ] = 255
            return segments.view(np.int64).item()

        return [
            (start, build_mask(start, pattern))
            for start in range(_SEGMENTS)
            for pattern in patterns
        ]

    def viable(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of XORed pairs whose chain from ``start`` meets every threshold."""
        segments = differences.view(np.uint8).reshape(-1, _SEGMENTS)
        candidates = np.arange(len(segments))
        distances = np.zeros(len(segments), np.uint8)
        for step in range(_SEGMENTS - 1):
            distances += np.bitwise_count(
                segments[candidates, (start + step) % _SEGMENTS]
            )
            within_threshold = distances <= self.budget(step + 1)
            candidates = candidates[within_threshold]
            distances = distances[within_threshold]
        return candidates

    def near(
        self, differences: np.ndarray, probes: list[tuple[int, int]]
    ) -> np.ndarray:
        """Return the indices of near-duplicate pairs found by the last probe but no earlier one."""
        matches = self.viable(differences, probes[-1][0])
        matches = matches[
            np.bitwise_count(differences[matches].view(np.uint64)) <= self.max_distance
        ]
        for start, mask in probes[:-1]:
            collisions = np.flatnonzero(differences[matches] & mask == 0)
            matches = np.delete(
                matches,
                collisions[self.viable(differences[matches[collisions]], start)],
            )
        return matches


def _find_near_duplicate_edges(
    fingerprints: DataFrame, ring_filter: PigeonringFilter, tile_size: int
) -> DataFrame:
    """Return edges that connect the distinct ``fingerprints`` as all near-duplicate pairs would."""
    probes = ring_filter.probes()
    blocking_keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for _, mask in probes)
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(blocking_keys).alias("probe", "key")
    )
    key_counts = store(entries.groupBy("probe", "key").count().filter("count > 1"))

    # Hash each key's fingerprints into buckets, and compare each pair of buckets in one tile.
    num_buckets = F.ceil(F.col("count") / tile_size)
    bucketed = skew_aware_join(entries, key_counts, ["probe", "key"]).select(
        *entries.columns,
        F.pmod(F.xxhash64("fingerprint"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )
    tiles = bucketed.groupBy(
        "probe", "key", F.least("own", "other"), F.greatest("own", "other")
    ).agg(
        F.expr("collect_list(IF(own <= other, fingerprint, NULL)) AS rows"),
        F.expr("collect_list(IF(own >= other, fingerprint, NULL)) AS columns"),
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.empty((2, 0), np.int64)
            probe_ids = batch["probe"].to_numpy()
            for probe_id in np.unique(probe_ids):
                for pairs in _iter_candidate_pairs(batch.filter(probe_ids == probe_id)):
                    matches = ring_filter.near(
                        pairs[0] ^ pairs[1], probes[: probe_id + 1]
                    )
                    if len(matches):
                        edges = _to_star_edges(np.hstack((edges, pairs[:, matches])))
            yield pa.record_batch(list(edges), names=["a", "b"])

    return tiles.select("probe", "rows", "columns").mapInArrow(
        find_tile_edges, "a long, b long"
    )


def _iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each tile's rows and columns in batches of bounded size."""
    rows, columns = (tiles[side].flatten().to_numpy() for side in ("rows", "columns"))
    heights, widths = (
        tiles[side].value_lengths().to_numpy() for side in ("rows", "columns")
    )
    column_starts = np.repeat(start_offsets(widths), heights)
    pair_counts = np.repeat(widths, heights)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for row_indices in np.split(np.arange(len(rows)), split_points):
        paired_columns = columns[
            ranges(column_starts[row_indices], pair_counts[row_indices])
        ]
        yield np.stack(
            (np.repeat(rows[row_indices], pair_counts[row_indices]), paired_columns)
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link each node to the smallest in its connected component, leaving fewer edges than nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack((nodes, nodes[parent]))[:, nodes != nodes[parent]]
