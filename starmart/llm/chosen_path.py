"""Candidate generation for a set similarity join, using Chosen Path trees.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE
2018). Each tree node uses the hash of its path to sample 1 / threshold signature positions on
average. A set follows one branch per position, keyed by its MinHash token at that position. Two
sets at the threshold therefore share one node per level on average, while the collision probability
of less similar sets decays geometrically. A node stops branching once it is small enough for
all-pairs comparison, or holds only a dense cluster of similar sets that branching would not split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from starmart.llm.batches import Columns, map_batches
from starmart.llm.shingles import SIGNATURE_SIZE, find_component_roots
from starmart.llm.words import flatten_to_bytes, mix64, positions_within_groups
from starmart.operators.joins import add_group_aggregates
from starmart.operators.reshape import union_all
from starmart.session import materialize

# Levels to descend between node size counts. Each count requires a shuffle.
STRIDES = (2, 3, 3)
# Maximum outliers in a dense cluster, in multiples of the leaf size. They cost one extra pass over
# the cluster.
STRAY_LEAVES = 8


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for a forest of `trees` trees with `branching` children per set and node.

    Two members of a leaf remain candidates if at least `min_agreement` signature positions match.
    """

    trees: int
    branching: float
    min_agreement: int


def plan_forest(threshold: float, recall: float) -> ForestConfig:
    """Return the smallest forest that finds a pair at `threshold` with probability >= `recall`.

    The bound assumes that the pair must share a node down to the last level. Nearly all pairs reach
    a leaf much earlier, so the actual false negative rate is far lower.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be from 0.5 to 1, and recall between 0 and 1")
    n_matches = np.arange(SIGNATURE_SIZE + 1)
    binom_coeffs = np.array([comb(SIGNATURE_SIZE, k) for k in n_matches], float)
    pmf = (
        binom_coeffs
        * threshold**n_matches
        * (1 - threshold) ** (SIGNATURE_SIZE - n_matches)
    )
    min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 1000))

    # Probability that a pair sharing a node shares no descendant a given number of levels below.
    min_branches, extra_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros(len(n_matches))
    for _ in range(sum(STRIDES)):
        branch_miss_prob = 1 - n_matches / SIGNATURE_SIZE * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_prob + extra_prob * branch_miss_prob
        )
    miss_prob[:min_agreement] = 1
    n_trees = next(
        n_trees for n_trees in count(1) if pmf @ miss_prob**n_trees <= 1 - recall
    )
    return ForestConfig(n_trees, 1 / threshold, min_agreement)


def candidate_groups(
    sets: DataFrame, forest: ForestConfig, leaf_size: int
) -> DataFrame:
    """Assign `sets` (`doc_id`, `signature`) to candidate groups so that similar pairs share one.

    Returns `group`, `doc_id` and `size`, the total size of the nodes that produced the membership.
    Nodes of at most `leaf_size` sets are refined by all-pairs signature comparison. A larger
    terminal node holds a dense cluster. Every tree finds the same cluster, so nodes with the same
    central member are merged into one group.
    """
    # Each frontier is read twice: to count its descendant nodes and to list their members.
    signatures = materialize(sets.select("doc_id", "signature"), "signatures")
    frontier = signatures.withColumn("nodes", sequence(lit(1), lit(forest.trees)))
    leaves, dense_clusters = [], []
    for levels in STRIDES:
        descend_fn = partial(descend, forest.branching, levels)
        members = add_group_aggregates(
            map_batches(frontier, descend_fn, "node long, doc_id long"),
            ["node"],
            ["doc_id"],
            {"size": F.count("*")},
            lambda nodes: nodes.filter("size > 1"),
        )
        members = materialize(members, "tree-nodes")
        if not leaves:
            # Most sets share no node, so filter them out to avoid shuffling them again.
            signatures = materialize(
                signatures.join(members, "doc_id", "semi"), "signatures"
            )
        leaves.append(members.filter(col("size") <= leaf_size))
        large_nodes = _find_large_nodes(members, forest.trees, leaf_size)
        dense_clusters.append(large_nodes.filter("is_crowd"))
        nodes_to_split = large_nodes.filter("NOT is_crowd")
        if len(leaves) == len(STRIDES) or nodes_to_split.isEmpty():
            break
        nodes = nodes_to_split.groupBy("doc_id").agg(
            collect_list("node").alias("nodes")
        )
        frontier = materialize(nodes.join(signatures, "doc_id"), "frontier")

    members_agg = collect_list(struct("doc_id", "signature")).alias("members")
    leaf_nodes = (
        union_all(leaves).join(signatures, "doc_id").groupBy("node").agg(members_agg)
    )
    compare_fn = partial(_compare_signatures, forest.min_agreement)
    leaf_groups = map_batches(
        leaf_nodes.select("members"), compare_fn, "doc_ids array<long>"
    ).distinct()
    leaf_groups = leaf_groups.select(
        xxhash64("doc_ids").alias("group"),
        explode("doc_ids").alias("doc_id"),
        size("doc_ids").cast("long").alias("size"),
    )
    merged = union_all([*dense_clusters, nodes_to_split]).groupBy(
        col("centre").alias("group"), "doc_id"
    )
    return leaf_groups.unionByName(merged.agg(F.sum("size").alias("size")))


def _find_large_nodes(members: DataFrame, n_trees: int, leaf_size: int) -> DataFrame:
    """Return the members of nodes larger than `leaf_size`, with `centre` and `is_crowd` added.

    `centre` is the member that appears in the most large nodes. A set at the similarity threshold
    to a dense cluster appears in about one large node per tree, at any level. `is_crowd` marks a
    dense cluster: only a small, bounded minority of its members appear in fewer than half as many.
    """
    nodes_per_doc = F.count("*").over(Window.partitionBy("doc_id"))
    n_outliers = count_if(2 * col("company") < n_trees)
    aggs = {
        "centre": F.max(struct("company", "doc_id")).doc_id,
        "is_crowd": n_outliers
        <= least(F.count("*") / 4, lit(STRAY_LEAVES * leaf_size)),
    }
    large_nodes = members.filter(col("size") > leaf_size).withColumn(
        "company", nodes_per_doc
    )
    return materialize(
        add_group_aggregates(large_nodes, ["node"], ["doc_id"], aggs), "large-nodes"
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return flatten_to_bytes(signatures)[0].view(np.uint32).reshape(-1, SIGNATURE_SIZE)


def descend(branching: float, levels: int, sets: pa.RecordBatch) -> Columns:
    """Return the nodes that each set reaches `levels` levels below its current `nodes`."""
    signatures = _signature_matrix(sets["signature"])
    nodes = mix64(sets["nodes"].flatten().to_numpy())
    row_indices = np.repeat(
        np.arange(len(sets)), sets["nodes"].value_lengths().to_numpy()
    )
    for _ in range(levels):
        n_branches = (branching + (nodes >> 40) / (1 << 24)).astype(np.int64)
        row_indices = np.repeat(row_indices, n_branches)
        branch_hashes = mix64(
            np.repeat(nodes, n_branches)
            + positions_within_groups(n_branches).astype(np.uint64)
        )
        nodes = mix64(
            branch_hashes ^ signatures[row_indices, branch_hashes % SIGNATURE_SIZE]
        )
    return {"node": nodes.view(np.int64), "doc_id": sets["doc_id"].take(row_indices)}


def _compare_signatures(min_agreement: int, leaves: pa.RecordBatch) -> Columns:
    """Split each leaf into connected components of similar signatures, dropping singletons."""
    members = leaves["members"].flatten()
    doc_ids = members.field("doc_id").to_numpy()
    signatures = _signature_matrix(members.field("signature"))
    offsets = leaves["members"].offsets.to_numpy()
    components = []
    for start, end in pairwise((offsets - offsets[0]).tolist()):
        leaf = signatures[start:end]
        adjacency = (leaf[:, None] == leaf).sum(axis=2) >= min_agreement
        if adjacency.all():
            components.append(np.sort(doc_ids[start:end]))
        elif adjacency.sum() > len(leaf):
            roots = find_component_roots(adjacency)
            shared_roots = np.flatnonzero(np.bincount(roots) > 1)
            components.extend(
                np.sort(doc_ids[start:end][roots == root]) for root in shared_roots
            )
    return {"doc_ids": components}
