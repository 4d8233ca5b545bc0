"""A cover tree for cosine similarity, with a dual-tree traversal that finds all similar pairs.

The metric is chord distance between unit vectors, which unlike cosine distance satisfies the
triangle inequality. Each level covers the points with balls of half the radius of the level above,
and every centre is also a centre on the next level (Beygelzimer et al., "Cover Trees for Nearest
Neighbor", 2006).
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidegauge.llm.batches import expand_ranges

# Safety margin for distance bounds, well above the error of a chord computed from a rounded cosine.
MARGIN = 1e-6

_TILE_SIZE = 512


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Node ``i`` covers ``size[i]`` rows of ``vectors`` starting at ``start[i]``. The first is its
    centre, and all lie within ``radius[i]`` of it. Its children are the ``fanout[i]`` nodes
    starting at ``child[i]``; a leaf is its own only child. ``ids`` holds each point's id, and
    ``copies`` the number of input rows it represents.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    fanout: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the tree for shuffling, storing vectors as float32 when that is lossless."""
        downcast = self.vectors.astype(np.float32)
        compact_tree = (
            self._replace(vectors=downcast)
            if (downcast == self.vectors).all()
            else self
        )
        buffer = io.BytesIO()
        np.savez(buffer, **compact_tree._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialise a tree written by ``to_bytes``."""
        tree = cls(**np.load(io.BytesIO(data)))
        return tree._replace(vectors=tree.vectors.astype(np.float64, copy=False))


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to near unit length by powers of two, which preserves cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Build a tree from one or more finite, non-zero vectors, skipping levels with no splits."""
    unit_vectors = normalise_vectors(vectors)
    order = np.arange(len(unit_vectors))
    spans, node_attrs = [(0, len(unit_vectors))], []
    for node, (start, size) in enumerate(spans):
        if size == 1:
            node_attrs.append((0.0, node, 1))
            continue
        members = order[start : start + size]
        radius = chord(unit_vectors[members] @ unit_vectors[members[0]]).max()
        balls = _split_ball(unit_vectors[members], radius)
        node_attrs.append((radius, len(spans), len(balls)))
        members[:] = members[np.concatenate(balls)]
        for ball in balls:
            spans.append((start, len(ball)))
            start += len(ball)
    node_arrays = map(np.array, (*zip(*spans), *zip(*node_attrs)))
    return CoverTree(
        ids[order], copies[order], rescale_vectors(vectors[order]), *node_arrays
    )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover each point pair with cosine >= ``threshold`` exactly once.

    A node pair is pruned if its lower distance bound is too large, and yielded whole if its upper
    bound guarantees a match. Otherwise its children are visited, one tile at a time.

    Centres are compared in float32 when the error is small relative to the search radius, with
    bounds widened by the worst-case rounding error. Borderline points are rechecked in float64.
    """
    search_radius = chord(threshold)
    dtype, max_error = _choose_precision(left.vectors.shape[1], search_radius)
    left_unit_vectors, right_unit_vectors = (
        normalise_vectors(tree.vectors).astype(dtype) for tree in (left, right)
    )
    root = np.zeros(1, np.int64)
    stack = [_Tile(root, root, np.ones((1, 1), np.bool_))]
    while stack:
        tile = stack.pop()
        right_batches = list(
            _iter_child_batches(right, tile.columns, right_unit_vectors)
        )
        for left_batch in _iter_child_batches(left, tile.rows, left_unit_vectors):
            active_columns = tile.pairs[
                left_batch.parents[0] : left_batch.parents[-1] + 1
            ].any(axis=0)
            for right_batch in (
                batch for batch in right_batches if active_columns[batch.parents].any()
            ):
                cosines = left_batch.centres @ right_batch.centres.T
                distance_limit = (
                    search_radius
                    + MARGIN
                    + left_batch.radii[:, None]
                    + right_batch.radii
                )
                min_cosine = (1 - distance_limit**2 / 2 - max_error).astype(dtype)
                i, j = np.divmod(
                    np.flatnonzero(cosines >= min_cosine), len(right_batch.nodes)
                )
                is_candidate = tile.pairs[left_batch.parents[i], right_batch.parents[j]]
                if not is_candidate.any():
                    continue
                i, j = i[is_candidate], j[is_candidate]
                a, b = left_batch.nodes[i], right_batch.nodes[j]
                distances = chord(cosines[i, j].astype(np.float64) - max_error)
                is_match = (
                    distances + left.radius[a] + right.radius[b]
                    <= search_radius - MARGIN
                )
                is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
                borderline = np.flatnonzero(is_leaf_pair & ~is_match)
                for chunk in np.array_split(
                    borderline, 1 + len(borderline) // _TILE_SIZE
                ):
                    pair_vectors = (
                        left.vectors[left.start[a[chunk]]],
                        right.vectors[right.start[b[chunk]]],
                    )
                    is_match[chunk] = _cosine_similarity(*pair_vectors) >= threshold
                if is_match.any():
                    yield a[is_match], b[is_match]
                unresolved = np.zeros(cosines.shape, np.bool_)
                unresolved[i, j] = ~(is_match | is_leaf_pair)
                if (row_mask := unresolved.any(axis=1)).any():
                    column_mask = unresolved.any(axis=0)
                    pairs = unresolved[row_mask][:, column_mask]
                    stack.append(
                        _Tile(
                            left_batch.nodes[row_mask],
                            right_batch.nodes[column_mask],
                            pairs,
                        )
                    )


class _Tile(NamedTuple):
    """Nodes from two trees, with a mask of the ``pairs`` whose children still need comparing."""

    rows: np.ndarray
    columns: np.ndarray
    pairs: np.ndarray


class _NodeBatch(NamedTuple):
    """A batch of ``nodes`` with their centres, radii and the tile indices of their ``parents``."""

    nodes: np.ndarray
    parents: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _choose_precision(
    dimensions: int, search_radius: float
) -> tuple[type[np.floating], float]:
    """Return the dtype for computing unit-vector cosines and its worst-case rounding error."""
    error32, error64 = (
        (dimensions + 4) * float(np.finfo(t).eps) for t in (np.float32, np.float64)
    )
    return (
        (np.float32, error32)
        if chord(1 - error32) < search_radius / 8
        else (np.float64, error64)
    )


def _iter_child_batches(
    tree: CoverTree, nodes: np.ndarray, unit_vectors: np.ndarray
) -> Iterator[_NodeBatch]:
    """Yield child nodes in batches. Leaves are batched separately and share one radius of 0."""
    children, parents = expand_ranges(tree.child[nodes], tree.fanout[nodes])
    for is_leaf in (True, False):
        indices = np.flatnonzero((tree.size[children] == 1) == is_leaf)
        for start in range(0, len(indices), _TILE_SIZE):
            chunk = indices[start : start + _TILE_SIZE]
            radii = np.zeros(1) if is_leaf else tree.radius[children[chunk]]
            yield _NodeBatch(
                children[chunk],
                parents[chunk],
                unit_vectors[tree.start[children[chunk]]],
                radii,
            )


def _split_ball(unit_vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split a ball into balls of the next smaller power-of-two radius, each listed centre first.

    A point becomes a centre only if no earlier centre covers it, which keeps centres separated.
    """
    if radius < MARGIN:
        return list(np.arange(len(unit_vectors))[:, None])
    level = math.ceil(math.log2(radius - MARGIN / 2)) - 1
    min_cosine = 1 - 4.0**level / 2
    unassigned = np.ones(len(unit_vectors), np.bool_)
    balls = []
    while len(remaining := np.flatnonzero(unassigned)):
        centres = remaining[:_TILE_SIZE]
        for centre, covered in zip(
            centres, unit_vectors[centres] @ unit_vectors[remaining].T >= min_cosine
        ):
            if unassigned[centre]:
                unassigned[centre] = False
                ball = remaining[covered][unassigned[remaining[covered]]]
                unassigned[ball] = False
                balls.append(np.concatenate([[centre], ball]))
    return balls


def _cosine_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.vecdot(one, other) / np.sqrt(
        np.vecdot(one, one) * np.vecdot(other, other)
    )
