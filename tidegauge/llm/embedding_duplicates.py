"""Exact grouping of near-duplicate embeddings by dual-tree traversal of a distributed cover tree.

The top level of the tree is a set of cells, each a ball around a pivot. Each cell is partitioned
into blocks of bounded size, and each block has its own cover tree (``cover_tree``). Cell pairs are
compared by covering radius like any other node pair: distant pairs are pruned and fully matching
pairs are counted in bulk, so a large cluster of near-duplicates takes linear time. Only the trees
of unresolved cell pairs are traversed, producing match counts and spanning edges. Trees are batched
into groups ("groves") and each task compares two groups, so a tree is shuffled once per group that
it must be compared with.

Pruning is effective when the vectors have low intrinsic dimension. When they are spread evenly over
many dimensions, nearly all block pairs are compared and the cost is quadratic in the block count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tidegauge.llm.batches import flatten_lists, sliced_udf, struct_array
from tidegauge.llm.components import connected_components, with_component
from tidegauge.llm.cover_tree import (
    MARGIN,
    CoverTree,
    build_tree,
    chord,
    find_similar_node_pairs,
    normalise_vectors,
)
from tidegauge.llm.frames import with_fields, materialise
from tidegauge.operators.components import find_component_roots

_VALID_VECTOR_SQL = """
    coalesce(
        vec_id IS NOT NULL
        AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf')),
        false
    )
"""

# A cell's partitioning: the number of ``blocks``, with ids from ``start`` at intervals of ``step``.
_CELL_SPLIT_COLUMNS = ["cell", "blocks", "start", "step"]


def group_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
    max_pivots: int = 512,
    grove_bytes: int = 64 << 20,
) -> DataFrame:
    """Group near-duplicate embeddings, returning vec_id, n_links, component_id and kept per row.

    The input needs ``vec_id`` and ``embedding`` columns. Two rows match if their double-precision
    cosine similarity is at least ``threshold``. ``n_links`` counts the other rows matched directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with
    that id. ``block_rows`` limits the size of a tree, ``grove_bytes`` each of a task's two tree
    groups, and ``max_pivots`` the broadcast cell table. None of them affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing, and
    vectors of different dimensions never match. A row with a null id also matches nothing, and is
    kept with a null component. Duplicate rows match each other. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or min(block_rows, max_pivots, grove_bytes) < 1:
        raise ValueError("The threshold must be a cosine, and the sizes positive.")
    # Keep float vectors in single precision to halve the shuffle size; the tasks upcast them.
    [(_, input_type)] = embeddings.select("embedding").dtypes
    vector_type = input_type if input_type == "array<float>" else "array<double>"
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast(vector_type).alias("vector")
    ).withColumn("key", expr("unhex(md5(to_json(vector)))"))
    unique_vectors = materialise(
        vectors.filter(_VALID_VECTOR_SQL)
        .groupBy("key")
        .agg(
            *map(
                expr,
                (
                    "min(vec_id) AS node",
                    "count(*) AS copies",
                    "first(vector) AS vector",
                ),
            )
        )
        .withColumn("point", monotonically_increasing_id())
    )
    matches = materialise(
        _find_matches(unique_vectors, threshold, block_rows, max_pivots, grove_bytes)
    )
    nodes = unique_vectors.select("point", "node")
    edges = matches.join(nodes, "point").join(nodes.toDF("partner", "peer"), "partner")
    components = connected_components(edges.select("node", "peer"))
    match_counts = matches.groupBy("point").agg((F.sum("close") - 1).alias("n_links"))
    assignments = with_component(
        unique_vectors.drop("vector").join(match_counts, "point"), components
    )
    valid_df = (
        vectors.filter(_VALID_VECTOR_SQL)
        .join(assignments, "key")
        .select("vec_id", "n_links", "component")
    )
    invalid_df = vectors.filter(f"NOT {_VALID_VECTOR_SQL}").select(
        "vec_id", lit(0), "vec_id"
    )
    groups = valid_df.union(invalid_df).toDF("vec_id", "n_links", "component_id")
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


def _find_matches(
    unique_vectors: DataFrame,
    threshold: float,
    block_rows: int,
    max_pivots: int,
    grove_bytes: int,
) -> DataFrame:
    """Return rows of ``point``, a partial match count (``close``) and a connected ``partner``."""
    n_points, max_dimension = unique_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    n_pivots = min(max_pivots, math.ceil(n_points / block_rows))
    sample = [
        row.vector
        for row in unique_vectors.orderBy("key").select("vector").take(n_pivots)
    ]
    pivots = {
        dimension: normalise_vectors(
            np.array([vector for vector in sample if len(vector) == dimension])
        )
        for dimension in set(map(len, sample))
    }
    assigned, cells = _partition_into_cells(
        unique_vectors, pivots, chord(threshold), block_rows
    )
    cell_pairs = unique_vectors.sparkSession.createDataFrame(
        _find_candidate_cell_pairs(cells, pivots, chord(threshold))
    )
    bulk_matches = assigned.join(broadcast(cell_pairs.filter("close")), "cell").select(
        "point", col("other_copies").alias("close"), col("other_point").alias("partner")
    )
    parallelism = unique_vectors.sparkSession.sparkContext.defaultParallelism
    # Make tree groups as large as a task allows, unless that leaves fewer group pairs than cores.
    target_rows = math.ceil(n_points / math.isqrt(2 * parallelism))
    rows_per_group = max(1, min(grove_bytes // (8 * max_dimension), target_rows))
    replicated_trees = _replicate_trees(
        _build_block_trees(assigned), cell_pairs.filter("NOT close"), rows_per_group
    )
    return bulk_matches.union(_compare_tree_groups(replicated_trees, threshold))


def _partition_into_cells(
    unique_vectors: DataFrame,
    pivots: dict[int, np.ndarray],
    search_radius: float,
    block_rows: int,
) -> tuple[DataFrame, pa.Table]:
    """Assign each vector a ``cell`` and ``block``, and return the vectors and the cell table.

    Vectors within half the search radius of their nearest pivot all match each other, and get a
    separate cell if there are enough of them. Dimensions with no pivot share one cell, with
    ``length`` 0. A block's id is its nominal starting row offset with all cells concatenated.
    """
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        dimensions, pivot_indices = np.zeros((2, len(vectors)), np.int64)
        distances = np.full(len(vectors), np.inf)
        for dimension, indices, matrix in _group_by_dimension(vectors):
            if dimension in broadcast_pivots.value:
                cosines = (
                    normalise_vectors(matrix) @ broadcast_pivots.value[dimension].T
                )
                dimensions[indices], pivot_indices[indices] = dimension, cosines.argmax(
                    axis=1
                )
                distances[indices] = chord(cosines.max(axis=1))
        return struct_array(
            {"length": dimensions, "pivot": pivot_indices, "distance": distances}
        )

    nearest_pivot_udf = sliced_udf(
        find_nearest_pivot, "length BIGINT, pivot BIGINT, distance DOUBLE"
    )
    assigned = with_fields(
        unique_vectors.select("point", "copies", "vector"), nearest_pivot_udf("vector")
    )
    # Materialise, since a task retried on another machine could round a pivot tie differently.
    assigned = materialise(
        assigned.withColumn(
            "core", col("distance") <= float(search_radius / 2 - MARGIN)
        )
    )
    region_keys = ["length", "pivot", "core"]
    agg_exprs = (
        "count(*) AS points",
        "sum(copies) AS copies",
        "max(distance) AS distance",
    )
    region_stats = materialise(
        assigned.groupBy(region_keys)
        .agg(*map(expr, agg_exprs), F.min("point").alias("point"))
        .withColumn(
            "cell",
            expr(f"xxhash64(length, pivot, core AND 4 * points >= {block_rows})"),
        )
    )
    cells = (
        region_stats.groupBy("cell", "length", "pivot")
        .agg(
            *map(expr, ("sum(points) AS points", *agg_exprs[1:], "min(point) AS point"))
        )
        .selectExpr(
            "*", f"ceil(points / {block_rows}) AS blocks", "points DIV blocks AS step"
        )
        .toArrow()
    )
    sizes = cells["points"].to_numpy()
    cells = cells.append_column("start", pa.array(sizes.cumsum() - sizes))
    cell_splits = unique_vectors.sparkSession.createDataFrame(
        cells.select(_CELL_SPLIT_COLUMNS)
    )
    assigned = assigned.join(
        broadcast(region_stats.select(*region_keys, "cell").join(cell_splits, "cell")),
        region_keys,
    )
    block_sql = "start + step * pmod(xxhash64(point), blocks) AS block"
    return assigned.selectExpr("point", "copies", "vector", "cell", block_sql), cells


def _find_candidate_cell_pairs(
    cells: pa.Table, pivots: dict[int, np.ndarray], search_radius: float
) -> pa.Table:
    """Return candidate cell pairs in both directions, flagged ``close`` if all points match."""
    dimensions = cells["length"].to_numpy()
    radii = cells["distance"].to_numpy()
    distances = np.zeros((len(cells), len(cells)))
    for dimension, centres in pivots.items():
        indices = np.flatnonzero(dimensions == dimension)
        centres = centres[cells["pivot"].to_numpy()[indices]]
        distances[np.ix_(indices, indices)] = chord(centres @ centres.T)
    radius_sums = radii[:, None] + radii
    left, right = np.nonzero(
        (dimensions[:, None] == dimensions)
        & (distances - radius_sums <= search_radius + MARGIN)
    )
    return pa.table(
        {
            "cell": cells["cell"].take(left),
            "close": (distances + radius_sums)[left, right] <= search_radius - MARGIN,
            **{
                f"other_{c}": cells[c].take(right)
                for c in (*_CELL_SPLIT_COLUMNS, "copies", "point")
            },
        }
    )


def _build_block_trees(assigned: DataFrame) -> DataFrame:
    """Build one serialised ``tree`` per block and vector dimension (``length``)."""

    def build_trees(table: pa.Table) -> pa.Table:
        point_ids = table["point"].to_numpy()
        copies = table["copies"].to_numpy()
        block_key = table.select(["cell", "block"]).slice(0, 1).to_pylist()[0]
        tree_rows = []
        for dimension, indices, matrix in _group_by_dimension(
            table["vector"].combine_chunks()
        ):
            tree = build_tree(point_ids[indices], copies[indices], matrix)
            tree_rows.append(block_key | {"length": dimension, "tree": tree.to_bytes()})
        return pa.Table.from_pylist(tree_rows)

    return assigned.groupBy("cell", "block").applyInArrow(
        build_trees, "cell BIGINT, block BIGINT, length BIGINT, tree BINARY"
    )


def _replicate_trees(
    trees: DataFrame, cell_pairs: DataFrame, rows_per_group: int
) -> DataFrame:
    """Replicate each tree once per tree group with blocks of its candidate cells (``partners``)."""
    candidate_cells = cell_pairs.groupBy("cell").agg(
        collect_list(
            struct(*(col(f"other_{c}").alias(c) for c in _CELL_SPLIT_COLUMNS))
        ).alias("others")
    )
    block_ids_sql = "transform(others, o -> sequence(o.start, o.start + o.step * (o.blocks - 1), o.step))"
    group_ids_sql = f"array_distinct(transform(flatten({block_ids_sql}), start -> start DIV {rows_per_group}))"
    return (
        trees.join(broadcast(candidate_cells), "cell")
        .selectExpr(
            "*",
            f"block DIV {rows_per_group} AS grove",
            f"explode({group_ids_sql}) AS other_grove",
        )
        .selectExpr(
            "least(grove, other_grove) AS low",
            "greatest(grove, other_grove) AS high",
            "others.cell AS partners",
            "grove",
            "cell",
            "length",
            "tree",
        )
    )


def _compare_tree_groups(replicated_trees: DataFrame, threshold: float) -> DataFrame:
    def compare_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_rows = [row for batch in batches for row in batch.to_pylist()]
        for left, right in combinations_with_replacement(tree_rows, 2):
            is_current_group_pair = {left["grove"], right["grove"]} == {
                left["low"],
                left["high"],
            }
            if is_current_group_pair and right["cell"] in left["partners"]:
                pair_rows = [left] if left is right else [left, right]
                trees = [
                    CoverTree.from_bytes(tree_row["tree"]) for tree_row in pair_rows
                ]
                yield from _summarise_matches(trees, threshold).to_batches()

    return replicated_trees.groupBy("low", "high", "length").applyInArrow(
        compare_trees, "point BIGINT, close BIGINT, partner BIGINT"
    )


def _summarise_matches(trees: list[CoverTree], threshold: float) -> pa.Table:
    """Aggregate the matches between two trees, or within one, into one row per matched point."""
    ids = np.concatenate([tree.ids for tree in trees])
    cumulative_counts = np.cumsum(
        np.concatenate([[0], *(tree.copies for tree in trees)])
    )
    left, right = trees[0], trees[-1]
    right_offset = len(ids) - len(right.ids)
    count_deltas, span_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        starts = np.array(
            [left.start[left_nodes], right_offset + right.start[right_nodes]]
        )
        stops = starts + [left.size[left_nodes], right.size[right_nodes]]
        # A self-join already yields each point pair in both directions, so it counts only one side.
        for side in range(len(trees)):
            other_side_counts = (
                cumulative_counts[stops[1 - side]] - cumulative_counts[starts[1 - side]]
            )
            np.add.at(count_deltas, starts[side], other_side_counts)
            np.add.at(count_deltas, stops[side], -other_side_counts)
        np.add.at(span_deltas, starts.ravel(), 1)
        np.add.at(span_deltas, stops.ravel() - 1, -1)
        roots = find_component_roots(*roots[starts], len(ids))[roots]
    connected_to_next = np.flatnonzero(span_deltas.cumsum())
    roots = find_component_roots(
        roots[connected_to_next], roots[connected_to_next + 1], len(ids)
    )[roots]
    match_counts = count_deltas.cumsum()[:-1]
    return pa.table(
        {"point": ids, "close": match_counts, "partner": ids[roots]}
    ).filter(match_counts > 0)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the dimension, row indices and vector matrix for each distinct vector dimension."""
    dimensions = np.diff(flatten_lists(vectors)[1])
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        values = (
            vectors.take(indices).flatten().to_numpy().astype(np.float64, copy=False)
        )
        yield dimension, indices, values.reshape(-1, dimension)
