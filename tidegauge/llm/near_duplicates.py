"""Near-duplicate grouping with MinHash LSH, verified against the full shingle sets.

Documents with identical shingle sets collapse into one node, and nodes with the same band key share
a bucket. A skewed bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Compare each member only with the bucket's hub, first by signature and then by shingle set, and
   compute connected components over the verified edges. This resolves every bucket that contains
   only true duplicates.
2. If a bucket's non-hub members still span several components, an edge may be missing. Apply an
   exact prefix filter to those members (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008). It prunes texts that only share boilerplate without pairing them, and
   generates only cross-component candidate pairs.

Buckets are never capped or sampled, so the result matches an all-pairs comparison in each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    length,
    size,
    struct,
)

from tidegauge.llm.components import connected_components, with_component
from tidegauge.llm.frames import (
    text_or_empty,
    with_fields,
    with_group_aggregates,
    materialise,
)
from tidegauge.llm.minhash import MinHash
from tidegauge.operators.ranking import get_top_n
from tidegauge.session import broadcast_if_small, checkpoint

# Target number of a shingle's postings that one task compares with each probe row.
_POSTINGS_PER_SLICE = 1024


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and ``kept``
    flags the document with that id. Null texts and texts without words match nothing. Rows with a
    null id also match nothing, and are kept with a null component. Duplicate rows each get the same
    result, and different texts that share an id are matched separately. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketches = materialise(with_fields(texts, minhash.sketch(col("text"))).drop("text"))
    is_valid = expr("size > 0 AND doc_id IS NOT NULL")
    nodes = materialise(
        sketches.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(first(c).alias(c) for c in ("signature", "bands")),
        )
    )
    labels = with_component(
        nodes.select("digest", "node"),
        _find_duplicate_components(texts, nodes, minhash),
    )
    labelled = (
        sketches.filter(is_valid)
        .join(labels, "digest")
        .select("doc_id", "size", "component")
    )
    singletons = sketches.filter(~is_valid).select("doc_id", "size", "doc_id")
    groups = labelled.union(singletons).toDF("doc_id", "n_shingles", "component_id")
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` flags as kept, with all their columns.

    If several rows share a kept id, keep the one with the longest text. Keep all null-id rows.
    """
    groups = group_near_duplicates(docs, minhash).dropna(subset="doc_id")
    by_id = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_ids = checkpoint(by_id.filter("NOT kept OR n > 1"))
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        candidates = repeated_rows.select("doc_id", "text", struct("*").alias("row"))
        longest = get_top_n(
            candidates, 1, ["doc_id"], [length("text").desc(), "text"], "copy"
        )
        deduplicated = deduplicated.union(longest.select("row.*"))
    return deduplicated.to(docs.schema)


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    hub_pairs = checkpoint(_pair_with_bucket_hubs(nodes))
    shingle_sets = materialise(_shingle_sets(texts, nodes, hub_pairs, minhash))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        joined = _beside(pairs, shingle_sets, "shingles")
        return joined.filter(minhash.sets_match(col("own"), col("other"))).select(
            "node", "peer"
        )

    signature_pairs = _beside(
        hub_pairs.select("node", "peer").distinct(), shingle_sets, "signature"
    )
    candidates = signature_pairs.filter(
        minhash.signatures_agree(col("own"), col("other"))
    )
    components = connected_components(verify_pairs(candidates))

    prefixes = _prefixes(
        shingle_sets, _find_unresolved_nodes(hub_pairs, components), minhash
    )
    for generate_candidates in (
        _pair_with_smallest_anchor,
        _find_cross_component_pairs,
    ):
        pairs = checkpoint(
            generate_candidates(with_component(prefixes, components)).distinct()
        )
        if not pairs.isEmpty():
            components = connected_components(components.union(verify_pairs(pairs)))
    return components


def _pair_with_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each non-hub ``node`` in a ``bucket`` with the bucket's hub as ``peer``.

    The hub is the member with the largest total bucket size. It is usually the original text and
    the same node in every band, which keeps the number of distinct pairs low.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = checkpoint(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    weighted_nodes = checkpoint(
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("weight"), collect_list("bucket").alias("buckets"))
    )
    members = weighted_nodes.select(
        "node", "weight", explode("buckets").alias("bucket")
    )
    hub = expr("max(struct(weight, node)).node AS peer")
    return (
        with_group_aggregates(members, ["bucket"], hub)
        .filter("node != peer")
        .drop("weight")
    )


def _shingle_sets(
    texts: DataFrame, nodes: DataFrame, hub_pairs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return signatures and full shingle sets, only for nodes that share a bucket."""
    ids = checkpoint(
        hub_pairs.select(explode(array("node", "peer")).alias("node")).distinct()
    )
    candidate_texts = texts.toDF("node", "text").join(
        broadcast_if_small(ids), "node", "left_semi"
    )
    shingle_sets = with_fields(candidate_texts, minhash.shingle_set(col("text"))).drop(
        "text"
    )
    join_keys = ["node", "digest"]
    return shingle_sets.dropDuplicates(join_keys).join(nodes.drop("bands"), join_keys)


def _beside(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto each pair, as ``own`` for the node and ``other`` for the peer."""
    lookup = nodes.select("node", col(column).alias("own"))
    return (
        pairs.select("node", "peer")
        .join(lookup, "node")
        .join(lookup.toDF("peer", "other"), "peer")
    )


def _find_unresolved_nodes(hub_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, component) for a bucket's non-hub members if they span several components."""
    members = checkpoint(with_component(hub_pairs.drop("peer"), components))
    spans_components = expr("min(component) != max(component) AS mixed")
    unresolved = with_group_aggregates(members, ["bucket"], spans_components).filter(
        "mixed"
    )
    return checkpoint(unresolved.select("node", "component").distinct())


def _prefixes(
    shingle_sets: DataFrame, unresolved: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles that occur in several components are considered, ordered by ascending frequency.
    A pair's overlap is limited to the shingles from its rarest shared one onwards, so ``room`` is
    an upper bound on the size of a matching set. The smaller node of a pair therefore satisfies
    ``room >= size``, which defines an ``anchor``. ``smallest`` is the shingle's smallest anchor.
    Postings whose size bounds rule out every anchor are dropped.
    """
    num, denom = minhash.ratio
    postings = shingle_sets.join(broadcast_if_small(unresolved), "node").selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(component) != max(component) AS mixed")
    )
    shared_shingles = checkpoint(shingle_stats.filter("mixed").drop("mixed"))
    sorted_shingles = (
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("node", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles"
            )
        )
        .withColumn("common", size("shingles").cast("bigint"))
    )
    prefix_len = (
        f"int(greatest(0, common + 1 - ({num} * size + {denom - 1}) DIV {denom}))"
    )
    prefixes = sorted_shingles.selectExpr(
        "node",
        "size",
        "common",
        f"posexplode(slice(shingles, 1, {prefix_len})) AS (rank, shingle)",
    ).selectExpr(
        "shingle",
        "node",
        "size",
        f"(common - rank) * {denom + num} DIV {num} - size AS room",
    )
    with_bounds = with_group_aggregates(
        checkpoint(prefixes.withColumn("anchor", expr("room >= size"))),
        ["shingle"],
        expr("min(struct(size, node, room)) FILTER (WHERE anchor) AS smallest"),
        expr("max(room) FILTER (WHERE anchor) AS most_room"),
    )
    return checkpoint(
        with_bounds.filter("least(size, room) >= smallest.size AND size <= most_room")
    )


def _pair_with_smallest_anchor(prefixes: DataFrame) -> DataFrame:
    """Pair each posting's node with the shingle's smallest anchor if their components differ.

    This step alone finds every group among texts that are small additions to the same boilerplate.
    """
    anchor_component = expr(
        "min(component) FILTER (WHERE node = smallest.node) AS theirs"
    )
    candidates = with_group_aggregates(prefixes, ["shingle"], anchor_component).filter(
        "component != theirs"
    )
    return candidates.filter("size <= smallest.room").selectExpr(
        "node", "smallest.node AS peer"
    )


def _find_cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-component candidate pairs that pass the prefix filter.

    At least one node of each pair is outside the component with the most postings for the shingle,
    so only those nodes form the probe side of the join. Postings are salted into slices to spread
    hot shingles across tasks. Anchors occupy the first slices, and non-anchors probe only those.
    """
    component_counts = prefixes.groupBy("shingle", "component").agg(
        expr("count_if(anchor) AS anchors"), expr("count_if(NOT anchor) AS others")
    )
    shingles = component_counts.groupBy("shingle").agg(
        expr("max(struct(anchors + others, component)).component AS largest"),
        ceil(F.sum("anchors") / _POSTINGS_PER_SLICE).alias("anchor_slices"),
        ceil(F.sum("others") / _POSTINGS_PER_SLICE).alias("other_slices"),
        count("*").alias("components"),
    )
    postings = checkpoint(
        prefixes.join(checkpoint(shingles.filter("components > 1")), "shingle")
    )
    salted_postings = postings.selectExpr(
        "*",
        "xxhash64(node) AS lot",
        "if(anchor, pmod(lot, anchor_slices), anchor_slices + pmod(lot, other_slices)) AS slice",
    )
    probes = postings.filter("component != largest").selectExpr(
        "shingle",
        "explode(sequence(0, anchor_slices + if(anchor, other_slices, 0) - 1)) AS slice",
        "struct(node, component, size, room) AS outsider",
    )
    return (
        salted_postings.join(probes, ["shingle", "slice"])
        .filter("component = largest OR component < outsider.component")
        .filter("size <= outsider.room AND outsider.size <= room")
        .selectExpr("node", "outsider.node AS peer")
    )
