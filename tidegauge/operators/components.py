"""Connected components of a graph of series, computed by randomised contraction.

Each iteration finds local components within each task, relabels every node with a representative
connected to it, and drops the resulting self-loops. Representatives are chosen with a new hash seed
each iteration, so even a long path shrinks by a roughly constant factor (Bögeholz et al.,
"In-Database Connected Component Analysis", 2020). No task needs to hold an entire component.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tidegauge.session import checkpoint


def find_connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Return each ``series`` in ``nodes`` with its component's minimum series name and size.

    ``input_edges`` holds undirected ``series``-``peer`` edges. Isolated nodes form singletons.
    """
    labelled = nodes.selectExpr("series", "series AS label")
    edges = checkpoint(input_edges.selectExpr("series AS a", "peer AS b"))
    for seed in itertools.count():
        if edges.isEmpty():
            break
        labels = checkpoint(_compute_node_labels(edges, seed))
        labelled = _relabel_nodes(labelled, "label", labels)
        remaining = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter("a != b")
        undirected = remaining.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = checkpoint(undirected.distinct())
    components = labelled.groupBy("label").agg(
        expr("min(series) AS group_name"), expr("count(*) AS group_size")
    )
    # The checkpoint forces a shuffle on this side too, so Spark can split a skewed component.
    return labelled.join(checkpoint(components), "label").drop("label")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("name", column)).drop("name")


def _compute_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.selectExpr(
        "*", f"xxhash64({seed}, a) AS lot_a", f"xxhash64({seed}, b) AS lot_b"
    )
    candidates = hashed.mapInArrow(
        _label_local_components, "node STRING, name STRING, lot BIGINT"
    )
    return candidates.groupBy("node").agg(expr("min(struct(lot, name)).name AS name"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node in its component within the batch."""
    for batch in filter(len, batches):
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["lot_a"], batch["lot_b"]])
        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        roots = hash_order[find_component_roots(src, dst, len(hashes))]
        nodes = endpoints.dictionary
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "name": nodes.take(roots),
                "lot": hashes[roots],
            }
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, given ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
