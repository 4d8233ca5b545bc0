"""Nearest-neighbour search for each series' most correlated peers, without a self-join.

Both searches take unit vectors and read them several times, so checkpoint the input first. Both
return ``series``, ``peer_rank``, ``peer`` and the exact ``correlation``, breaking ties by ascending
peer name. Each uses the same algorithm at every input size, and neither samples the series.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    desc,
    explode,
    expr,
    inline,
    posexplode,
    shiftright,
    xxhash64,
)

from tidegauge.operators.ranking import get_top_n
from tidegauge.operators.vectors import as_matrix
from tidegauge.session import checkpoint

_PAIR_SCHEMA = "series STRING, peer STRING, correlation DOUBLE"
_SCORES_PER_CHUNK = 2_000_000

# Correlations are quantised at this scale so that floating-point noise never breaks a tie.
_SCORE_SCALE = 1e13

_LSH_BITS = 62
_WINDOWS_PER_GROUP = 32

# The ring width in radians, and a tolerance on every bound that exceeds any rounding error.
_RING_WIDTH = math.pi / 36
_TOLERANCE = 1e-4


def find_approx_neighbours(
    vectors: DataFrame, k: int, window: int = 512, effort: float = 5.0
) -> DataFrame:
    """Find each series' approximate top ``k`` peers using locality-sensitive hashing (LSH).

    Series are sorted by their random-hyperplane hash, so that similar ones end up close together,
    and each is scored against at least ``window`` series on either side of it (Charikar,
    "Similarity Estimation Techniques from Rounding Algorithms", 2002). This is repeated for
    ``get_num_orderings`` sets of hyperplanes. The default ``effort`` gives over 90% recall even on
    uncorrelated series, the worst case; a market clustered into sectors needs far less.
    """
    num_series = vectors.count()
    num_orderings = get_num_orderings(num_series, window, effort)

    def compute_lsh_codes(column: pa.Array) -> pa.Array:
        matrix = as_matrix(column)
        plane_sets = np.random.default_rng(0).normal(
            size=(num_orderings, matrix.shape[1], _LSH_BITS)
        )
        codes = np.column_stack(
            [(matrix @ planes > 0) @ 2 ** np.arange(_LSH_BITS) for planes in plane_sets]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * num_orderings, codes.ravel()
        )

    def score_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for current in _iter_windows(batches, window):
            yield from _best_pairs(current, current, k)
            if previous is not None and previous["group"][0] == current["group"][0]:
                yield from _best_pairs(current, previous, k, both_ways=True)
            previous = current

    # Add one pseudo-random ordering so that even an outlier series gets candidates.
    random_code = expr(f"shiftrightunsigned(xxhash64(series), {64 - _LSH_BITS})")
    codes = array_append(
        arrow_udf(compute_lsh_codes, "ARRAY<BIGINT>")("vector"), random_code
    )
    prefix_bits = (num_series // (_WINDOWS_PER_GROUP * window)).bit_length()
    group = xxhash64("ordering", shiftright("code", _LSH_BITS - prefix_bits))
    sorted_df = (
        vectors.select("series", "vector", posexplode(codes).alias("ordering", "code"))
        .withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions("group", "code", "series")
    )
    return _rank_top_peers(sorted_df.mapInArrow(score_windows, _PAIR_SCHEMA), k)


def get_num_orderings(num_series: int, window: int, effort: float) -> int:
    """Return the number of LSH orderings that ``find_approx_neighbours`` uses.

    It grows with the square root of the number of series.
    """
    return max(1, math.ceil(effort * math.sqrt(num_series / window)))


def find_exact_neighbours(
    vectors: DataFrame,
    k: int,
    floor: float,
    centres: int = 64,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Find each series' exact top ``k`` peers with a correlation of at least ``floor``.

    Series are bucketed into rings by their angle to the nearest of ``centres`` k-means centroids.
    The rings are packed into shards of about ``shard_rows`` rows, inner rings first. A series
    probes only shards up to its own, so each pair is scored once, and the triangle inequality on
    angles prunes those shards further. Neither ``centres`` nor ``shard_rows`` affects the result.
    Pairs of series that are far from every centroid cannot be pruned, so their cost is quadratic.
    """
    if vectors.isEmpty():
        return _rank_top_peers(
            vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA), k
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        for batch in _split_batches_by_key(batches, "shard", "role"):
            if batch["shard"][0] != shard:
                shard, members = batch["shard"][0], []
            role = batch["role"][0].as_py()
            if role == "held":
                members = [pa.concat_batches([*members, batch])]
            elif members:
                yield from _best_pairs(
                    batch, members[0], k, floor, both_ways=role == "visiting"
                )

    replicated = replicate_to_shards(vectors, k, floor, centres, shard_rows)
    sorted_df = replicated.repartition("shard").sortWithinPartitions(
        "shard", "role", "series"
    )
    return _rank_top_peers(sorted_df.mapInArrow(search_shards, _PAIR_SCHEMA), k)


def replicate_to_shards(
    vectors: DataFrame, k: int, floor: float, centres: int, shard_rows: int
) -> DataFrame:
    """Replicate each series to every ``shard`` it must probe, tagged with its ``role`` there.

    The role is ``held`` for a member of the shard, ``visiting`` for a two-way query where both
    sides may gain a neighbour, and ``looking`` for a one-way query where only the query series may.
    """
    seeds = vectors.orderBy(xxhash64("series")).take(centres)
    centroids = _update_centroids(
        vectors, _update_centroids(vectors, np.array([seed.vector for seed in seeds]))
    )
    num_bands = math.ceil(math.pi / _RING_WIDTH) + 1

    def compute_centroid_angles(matrix: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(matrix @ centroids.T, -1, 1))

    def assign_rings(column: pa.Array) -> pa.Array:
        angles = compute_centroid_angles(as_matrix(column))
        band = (angles.min(axis=1) / _RING_WIDTH).astype(int)
        return pa.array(angles.argmin(axis=1) * num_bands + band)

    # Among duplicate vectors, only the first k + 1 by name can be a neighbour of any series.
    eligible = get_top_n(vectors, k + 1, ["vector"], ["series"], "copy")
    ring = arrow_udf(assign_rings, "BIGINT")("vector")
    ring_assignments = checkpoint(eligible.select("series", ring.alias("ring")))
    rings, ring_sizes = np.array(ring_assignments.groupBy("ring").count().collect()).T
    max_angle = math.acos(floor) + _TOLERANCE
    is_outer_ring = (rings % num_bands + 1) * _RING_WIDTH + max_angle > math.pi / 2
    order = np.lexsort((rings, is_outer_ring))
    rings, ring_sizes = rings[order], ring_sizes[order]
    end_offsets = np.cumsum(ring_sizes)
    shard_starts = np.arange(0, end_offsets[-1], shard_rows)
    ring_starts = np.searchsorted(end_offsets, shard_starts, side="right")
    ring_stops = np.searchsorted(end_offsets - ring_sizes, shard_starts + shard_rows)
    ring_to_index = np.zeros(len(centroids) * num_bands, int)
    ring_to_index[rings] = np.arange(len(rings))

    def route_to_shards(
        column: pa.Array, ring_ids: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        ring_idx = ring_to_index[ring_ids.fill_null(0)]
        home_shards = (
            end_offsets[ring_idx] - 1 - hashes.to_numpy() % ring_sizes[ring_idx]
        ) // shard_rows
        home_shards[ring_ids.is_null().to_numpy(False)] = len(shard_starts)
        matrix, shards = as_matrix(column), []
        for chunk in _chunk_rows(
            np.arange(len(matrix)), len(rings) + len(shard_starts)
        ):
            angles = compute_centroid_angles(matrix[chunk])[:, rings // num_bands]
            lower_bounds = (
                np.abs(angles - (rings % num_bands + 0.5) * _RING_WIDTH)
                - _RING_WIDTH / 2
            )
            cumulative_hits = np.pad(
                np.cumsum(lower_bounds <= max_angle, axis=1), ((0, 0), (1, 0))
            )
            should_probe = (
                cumulative_hits[:, ring_stops] > cumulative_hits[:, ring_starts]
            )
            should_probe &= np.arange(len(shard_starts)) <= home_shards[chunk, None]
            shards += map(np.flatnonzero, should_probe)
        return pa.StructArray.from_arrays(
            [home_shards, pa.array(shards)], ["home", "shards"]
        )

    route_udf = arrow_udf(route_to_shards, "home BIGINT, shards ARRAY<BIGINT>")
    roles = """CASE WHEN shard = home THEN array('held', 'looking')
                    WHEN ring IS NULL THEN array('looking') ELSE array('visiting') END"""
    return (
        vectors.join(ring_assignments, "series", "left")
        .select("*", inline(array(route_udf("vector", "ring", xxhash64("series")))))
        .withColumn("shard", explode("shards"))
        .selectExpr("shard", f"explode({roles}) AS role", "series", "vector")
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration over all series and return the updated centroids."""

    def assign_clusters(column: pa.Array) -> pa.Array:
        return pa.array((as_matrix(column) @ centroids.T).argmax(axis=1))

    clustered = vectors.withColumn(
        "axis", arrow_udf(assign_clusters, "BIGINT")("vector")
    )
    rows = (
        clustered.groupBy("axis")
        .agg(Summarizer.sum(array_to_vector("vector")))
        .collect()
    )
    sums = np.array([total.toArray() for _, total in rows])
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(
        sums, norms, out=centroids[[cluster for cluster, _ in rows]], where=norms > 0
    )


def _rank_top_peers(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("series", "peer").agg(
        F.max("correlation").alias("correlation")
    )
    top_peers = get_top_n(
        deduplicated, k, ["series"], [desc("correlation"), "peer"], "peer_rank"
    )
    return top_peers.select("series", "peer_rank", "peer", "correlation")


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of any key column changes."""
    for batch in filter(len, batches):
        ends = np.unique(
            np.concatenate([pc.run_end_encode(batch[c]).run_ends for c in columns])
        )
        yield from (batch[start:stop] for start, stop in itertools.pairwise([0, *ends]))


def _iter_windows(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch each group into windows of up to ``size`` rows, each sorted by series name."""
    for _, group_batches in itertools.groupby(
        _split_batches_by_key(batches, "group"), lambda batch: batch["group"][0]
    ):
        remainder = []
        for batch in group_batches:
            batch = pa.concat_batches([*remainder, batch])
            cutoff = len(batch) - len(batch) % size
            yield from (
                batch[i : i + size].sort_by("series") for i in range(0, cutoff, size)
            )
            remainder = [batch[cutoff:]]
        yield from (batch.sort_by("series") for batch in remainder if len(batch))


def _best_pairs(
    seekers: pa.RecordBatch,
    others: pa.RecordBatch,
    k: int,
    floor: float = -1.0,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches in ``others`` for each query row in ``seekers``.

    With ``both_ways``, also search in reverse. Both batches must be sorted by series name.
    """
    queries = as_matrix(seekers["vector"])
    targets = as_matrix(others["vector"]).T
    self_idx = pc.index_in(seekers["series"], others["series"]).fill_null(-1).to_numpy()
    for chunk in _chunk_rows(np.arange(len(seekers)), len(others)):
        scores = queries[chunk] @ targets
        names = seekers["series"].take(chunk)
        has_self_match = self_idx[chunk] >= 0
        scores[has_self_match, self_idx[chunk][has_self_match]] = -np.inf
        yield _select_top_k_pairs(scores, names, others["series"], k, floor)
        if both_ways:
            yield _select_top_k_pairs(scores.T, others["series"], names, k, floor)


def _select_top_k_pairs(
    scores: np.ndarray, names: pa.Array, peers: pa.Array, k: int, floor: float
) -> pa.RecordBatch:
    eligible_rows = np.flatnonzero(scores.max(axis=1) >= floor - _TOLERANCE)
    scores = np.rint(_SCORE_SCALE * scores[eligible_rows])
    row_idx = np.arange(len(eligible_rows))
    peer_idx = np.empty((k, len(row_idx)), int)
    top_scores = np.empty((k, len(row_idx)))
    for rank in range(k):
        peer_idx[rank] = scores.argmax(axis=1)
        top_scores[rank] = scores[row_idx, peer_idx[rank]] / _SCORE_SCALE
        scores[row_idx, peer_idx[rank]] = -np.inf
    is_valid = np.isfinite(top_scores) & (np.clip(top_scores, -1, 1) >= floor)
    return pa.record_batch(
        {
            "series": names.take(eligible_rows[np.nonzero(is_valid)[1]]),
            "peer": peers.take(peer_idx[is_valid]),
            "correlation": np.clip(top_scores[is_valid], -1, 1),
        }
    )


def _chunk_rows(rows: np.ndarray, num_targets: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks to limit memory use when scoring against ``num_targets``."""
    chunk_size = max(1, _SCORES_PER_CHUNK // num_targets)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
