"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

A vector's binary code holds the signs of its coordinates under rotations learned by iterative
quantization (Gong and Lazebnik, CVPR 2011). The code is split into m substrings, each with its own
hash table. Two codes less than m * (f + 1) bits apart differ in at most f bits of some substring,
so probing the tables with up to f flipped bits retrieves every code within that Hamming radius.
The candidate vectors are then reranked by exact distance.

The radius is adaptive. It grows for each query until it covers the likely Hamming distance of a
vector as near as the current k-th best. Spark partitions the index into shards and the queries into
blocks of bounded size, so duplicate vectors or codes, however many, cannot skew a single task.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import start_offsets, ranges
from tallymill.llm.documents import store
from tallymill.runtime.session import overridden

_ROTATION_STEPS = 20
_FOUND = "query_id long, vec_id long, distance double"

# Coordinates rarely repeat, so Parquet would build a dictionary of them only to discard it.
_NO_DICTIONARY = {"parquet.enable.dictionary": "false"}

# Query batch size for searching a shard. Each query uses about 20 bytes per shard row.
_QUERIES_AT_ONCE = 32

# Relative tolerance, well above the floating-point rounding error in a sum of squares.
_ROUNDING = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    caution: float = 2.0,
    substrings: int = 10,
    substring_bits: int = 12,
    sample_rows: int = 10_000,
    shard_rows: int = 8_192,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` to each query by Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``distance``. Ties are
    broken by the smaller id.

    The search radius is ``caution`` standard deviations above the expected Hamming distance: 2
    gives about 99% recall, and infinity gives exact results. The rotations are learned from at most
    ``sample_rows`` vectors, but every vector is indexed. A task holds about ``shard_rows`` vectors
    and as many queries. ``substring_bits`` (at most 16) works best near ``log2(shard_rows)``.

    Rows are dropped if their id is null, or if their vector is null, all zeros, not of the most
    common dimension, or contains a null or non-finite value. Duplicate rows count once, and if
    several vectors share an id, the nearest is used. Empty input returns no rows, and other columns
    are ignored.
    """
    if k < 1 or not 0 < substring_bits <= 16:
        raise ValueError("k must be positive, and substring_bits 1 to 16")
    with overridden(vectors.sparkSession, _NO_DICTIONARY):
        vectors = store(_filter_valid_vectors(vectors))
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return vectors.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS distance"
        )
    n_dims, n_rows = most_common
    dims_match = F.size("embedding") == n_dims
    vectors = vectors.filter(dims_match)
    queries = store(_filter_valid_vectors(queries).filter(dims_match))

    sampled_df = vectors.filter(
        _hash_bucket(math.ceil(n_rows / sample_rows), "sample") == 0
    )
    sample = sampled_df.orderBy("vec_id", "embedding").limit(sample_rows).toArrow()
    points = _to_matrix(sample["embedding"], n_dims, np.float64)
    coder = Coder.learn(points, substrings, substring_bits)

    def search_shard(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
        )
        results = [schema.empty_table()]
        if len(index_table):
            shard = Shard(coder, *coder.unpack(index_table))
            for start in range(0, len(query_table), _QUERIES_AT_ONCE):
                batch_ids, points, codes = coder.unpack(
                    query_table.slice(start, _QUERIES_AT_ONCE)
                )
                ids, distances = zip(
                    *shard.nearest(batch_ids, points, codes, k, caution)
                )
                query_ids = np.repeat(
                    batch_ids, [len(neighbour_ids) for neighbour_ids in ids]
                )
                columns = [query_ids, np.concatenate(ids), np.concatenate(distances)]
                results.append(pa.table(columns, schema=schema))
        return pa.concat_tables(results).combine_chunks()

    n_buckets = {
        "shard": math.ceil(n_rows / shard_rows),
        "block": max(math.ceil(queries.count() / shard_rows), 1),
    }

    def group_by_tile(df: DataFrame, key: str, other_key: str):
        encoded = df.withColumns(
            {"code": coder.column(), key: _hash_bucket(n_buckets[key], key)}
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets[other_key] - 1)))
        return encoded.withColumn(other_key, all_buckets).groupBy("shard", "block")

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(vectors, "shard", "block")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        tiles.applyInArrow(search_shard, _FOUND)
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes, stored as one integer per substring."""

    centre: np.ndarray
    directions: np.ndarray
    substrings: int
    substring_bits: int

    @classmethod
    def learn(cls, sample: np.ndarray, substrings: int, substring_bits: int) -> "Coder":
        """Learn a rotation of the principal axes that minimizes quantization error on ``sample``.

        If the code has more bits than there are dimensions, rotations from several random
        initializations are concatenated.
        """
        n_bits = substrings * substring_bits
        rng = np.random.default_rng(0)
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
        axes = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, -n_bits:]
        projected = unit_vectors @ axes
        n_axes = axes.shape[1]
        rotations = []
        for _ in range(math.ceil(n_bits / n_axes)):
            rotation = np.linalg.qr(rng.normal(size=(n_axes, n_axes))).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vh
            rotations.append(rotation)
        return cls(
            centre, axes @ np.hstack(rotations)[:, :n_bits], substrings, substring_bits
        )

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return the code substrings for each row of ``points``."""
        signs = (points - self.centre) @ self.directions > 0
        bit_values = 1 << np.arange(self.substring_bits, dtype=np.int32)
        return signs.reshape(-1, self.substrings, self.substring_bits) @ bit_values

    def column(self) -> Column:
        """Return an expression that encodes the ``embedding`` column."""

        @F.arrow_udf("array<int>")
        def encode_embeddings(embeddings: pa.Array) -> pa.Array:
            codes = self.encode(
                _to_matrix(embeddings, len(self.centre), np.float64)
            ).ravel()
            offsets = np.arange(0, len(codes) + 1, self.substrings, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, codes)

        return encode_embeddings("embedding")

    def unpack(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, vectors and codes of ``rows`` as NumPy arrays."""
        points = _to_matrix(rows["embedding"], len(self.centre), np.float64)
        return (
            rows["vec_id"].to_numpy(),
            points,
            _to_matrix(rows["code"], self.substrings, np.uint16),
        )


class Shard:
    """A partition of the index, with one hash table per substring that maps values to rows."""

    def __init__(
        self, coder: Coder, ids: np.ndarray, points: np.ndarray, codes: np.ndarray
    ):
        self._coder = coder
        self._ids = ids
        self._points = points
        self._codes = codes
        values = np.arange(1 << coder.substring_bits)
        popcounts = np.bitwise_count(values)
        self._masks = [
            values[popcounts == flips] for flips in range(coder.substring_bits + 1)
        ]
        self._tables = np.arange(coder.substrings) << coder.substring_bits
        buckets = (codes + self._tables).ravel()
        self._rows = np.argsort(buckets) // coder.substrings
        self._sizes = np.bincount(buckets, minlength=coder.substrings * len(values))
        self._starts = start_offsets(self._sizes)
        norms = np.linalg.norm(points - coder.centre, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._squares = np.vecdot(points, points)
        self._most_per_id = np.unique_counts(ids).counts.max()

    def probe(self, codes: np.ndarray, flips: int) -> np.ndarray:
        """Return rows with a substring exactly ``flips`` bits from that of any of ``codes``.

        The result may contain duplicates.
        """
        bucket_mask = np.zeros(len(self._sizes), bool)
        bucket_mask[(codes + self._tables)[..., None] ^ self._masks[flips]] = True
        buckets = np.flatnonzero(bucket_mask)
        return self._rows[ranges(self._starts[buckets], self._sizes[buckets])]

    def nearest(
        self,
        query_ids: np.ndarray,
        points: np.ndarray,
        codes: np.ndarray,
        k: int,
        caution: float,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` ids and distances found for each query in a batch, nearest first.

        The batch is probed together, and Hamming distances are computed once per retrieved code.
        Each query ranks only the codes within its own radius, so its result is independent of the
        rest of the batch.
        """
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(points)
        active = np.ones(len(points), bool)
        radii = np.full(len(points), math.inf)
        retrieved = np.zeros(len(self._ids), bool)
        ranked = self._ids == query_ids[:, None]
        hamming = np.zeros(ranked.shape, np.int32)
        for flips in range(len(self._masks)):
            if (unseen := ~retrieved).any():
                retrieved[self.probe(codes[active], flips)] = True
                new_rows = np.flatnonzero(retrieved & unseen)
                hamming[:, new_rows] = _hamming_distances(codes, self._codes[new_rows])
            probed_radius = self._coder.substrings * (flips + 1) - 1
            cutoffs = np.where(
                active, np.floor(np.fmin(radii, probed_radius)), -1
            ).astype(np.int32)
            candidates = retrieved & ~ranked & (hamming <= cutoffs[:, None])
            ranked |= candidates

            for query, rows in self._shortlists(candidates, points, k):
                _, distances = top_k[query] = self._rank(
                    top_k[query], rows, points[query], k
                )
                if len(distances) == k:
                    radii[query] = self._radius(points[query], distances[-1], caution)
            active[probed_radius >= radii] = False
            if not active.any():
                break
        return top_k

    def _shortlists(
        self, candidates: np.ndarray, points: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's candidate rows, pruning those that cannot be among its top ``k`` ids.

        Squared distances from dot products are cheap but imprecise, so borderline rows are kept.
        """
        row_mask = candidates.any(axis=0)
        min_rows = k * self._most_per_id
        dot_products = points @ self._points[row_mask].T
        row_to_column = start_offsets(row_mask)
        for query in np.flatnonzero(candidates.any(axis=1)):
            rows = np.flatnonzero(candidates[query])
            if len(rows) > min_rows:
                sum_squares = self._squares[rows] + points[query] @ points[query]
                estimates = sum_squares - 2 * dot_products[query][row_to_column[rows]]
                error_bounds = _ROUNDING * sum_squares + sys.float_info.min
                cutoff = np.partition(estimates + error_bounds, min_rows - 1)[
                    min_rows - 1
                ]
                # If a square overflows, the comparison is false and the row is kept.
                rows = rows[~(estimates - error_bounds > cutoff)]
            yield query, rows

    def _rank(
        self,
        so_far: tuple[np.ndarray, np.ndarray],
        rows: np.ndarray,
        point: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``rows`` with ``so_far`` and return the top ``k`` ids and their exact distances."""
        ids = np.append(so_far[0], self._ids[rows])
        distances = np.append(
            so_far[1], np.linalg.norm(self._points[rows] - point, axis=1)
        )
        order = np.lexsort((ids, distances))
        top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_k], distances[top_k]

    def _radius(self, point: np.ndarray, distance: float, caution: float) -> float:
        """Estimate a Hamming radius likely to cover a vector within ``distance`` of ``point``.

        Each bit differs with probability angle / pi, with the angle measured at the centre. The
        maximum angle follows from the law of cosines and the range of vector norms in this shard.
        """
        norm = np.linalg.norm(point - self._coder.centre)
        other_norm = min(
            max(math.sqrt(max(norm**2 - distance**2, 0)), self._shortest), self._longest
        )
        if norm * other_norm == 0:
            return math.inf
        cosine = (norm**2 + other_norm**2 - distance**2) / (2 * norm * other_norm)
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        expected_flips = self._coder.directions.shape[1] * flip_prob
        return expected_flips + caution * math.sqrt(
            max(expected_flips * (1 - flip_prob), 1)
        )


def _hamming_distances(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between ``codes`` and ``other_codes``."""
    distances = np.zeros((len(codes), len(other_codes)), np.int32)
    for left, right in zip(codes.T, np.ascontiguousarray(other_codes.T)):
        distances += np.bitwise_count(left[:, None] ^ right)
    return distances


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(f"vec_id IS NOT NULL AND {is_valid}").distinct()


def _hash_bucket(n_buckets: int, salt: str) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(salt), "vec_id", "embedding"), F.lit(n_buckets)
    ).cast("int")


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, kind: type
) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array), kind).reshape(-1, width)
