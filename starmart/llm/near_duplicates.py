"""Near-duplicate detection: a Chosen Path similarity join over MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Chosen Path trees assign the representatives to candidate groups.
3. Each candidate is compared with the most central document of its groups, its *anchor*. This
   resolves a large cluster of near duplicates in linear time.
4. Candidates not linked to their group's centre are compared with the whole group. If there are
   many, their unshared shingle counts are used first to prune pairs that cannot match.

Steps 3 and 4 compare full shingle sets in bounded-size batches called *cells*. A cell emits one
link per document instead of all pairs, and the links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.batches import (
    Columns,
    to_binary_array,
    select_id_and_text,
    map_batches,
)
from starmart.llm.chosen_path import candidate_groups, plan_forest
from starmart.llm.crowds import select_probes, compute_reaches
from starmart.llm.shingles import (
    SIGNATURE_SIZE,
    find_component_roots,
    build_shingle_sets,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import add_group_aggregates
from starmart.operators.reshape import union_all
from starmart.session import frees_scratch, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
LEAF_SIZE = 32
# A cell holds one or two blocks of about this much text. Short texts count as MIN_TEXT_BYTES.
BLOCK_BYTES = 1 << 20
MIN_TEXT_BYTES = 4096
# For up to this many blocks of unlinked candidates, direct comparison is cheaper than pruning.
FEW_BLOCKS = 4

PROFILE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
LINK_SCHEMA = "cell long, doc_id long, root long, is_guest boolean"

CompareFn = Callable[[DataFrame], DataFrame]


@frees_scratch
def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    For each row, returns `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether that is its own id). There are no false positive links, and a
    pair exactly at the threshold is found with probability at least `recall`.

    Words are split on ASCII whitespace. Rows with a null or blank text, or a null id, are never
    linked and are kept. Rows that share an id are treated as one document with the links of all its
    texts. Columns other than `doc_id` and `text` are ignored.
    """
    forest = plan_forest(threshold, recall)
    docs = select_id_and_text(docs)
    profiles = map_batches(
        docs, partial(_profile_documents, shingle_words), PROFILE_SCHEMA
    )
    profiles = materialize(profiles, "shingle-profiles")
    valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    exact_links = add_group_aggregates(
        valid_profiles, ["fingerprint"], ["doc_id"], {"root": F.min("doc_id")}
    )
    representatives = valid_profiles.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
    )
    groups = materialize(
        candidate_groups(representatives, forest, leaf_size), "candidate-groups"
    )
    # A shuffle hash join avoids sorting the texts and keeps the plan the same at any input size.
    candidate_ids = groups.select("doc_id").distinct().hint("shuffle_hash")
    texts = docs.join(candidate_ids, "doc_id", "semi").distinct()
    weight = greatest(octet_length("text"), lit(MIN_TEXT_BYTES))
    texts = materialize(texts.withColumn("weight", weight), "candidate-texts")
    groups = materialize(_with_weight_and_centrality(groups, texts), "weighted-groups")

    compare = partial(_compare_cells, texts, shingle_words, Fraction(str(threshold)))
    anchor_links = compare(_build_anchor_cells(groups, block_bytes)).filter(
        "NOT is_guest"
    )
    anchor_links = materialize(anchor_links, "anchor-links")
    members = materialize(
        _find_unresolved_groups(groups.join(anchor_links, "doc_id")), "open-groups"
    )
    members = materialize(
        _flag_oversized_groups(members, FEW_BLOCKS * block_bytes), "marked-groups"
    )
    oversized_groups = members.filter("is_crowded")
    members = members.withColumn("is_probe", col("is_loose"))
    if not oversized_groups.isEmpty():
        group_texts = texts.join(oversized_groups, "doc_id", "semi").select(
            "doc_id", "text"
        )
        pruning_bounds = compute_reaches(
            group_texts, valid_profiles, shingle_words, threshold
        )
        # The bounds do not apply to links with texts outside the oversized groups.
        members = select_probes(oversized_groups, pruning_bounds).unionByName(
            members.filter("NOT is_crowded")
        )
    probe_links = compare(_build_probe_cells(members, block_bytes))

    links = union_all(
        df.select("doc_id", "root") for df in (exact_links, anchor_links, probe_links)
    )
    roots = connected_components(links, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )
    return profiles.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near duplicates.

    Also deduplicates rows on id and text. `options` are passed to `find_near_duplicates`.
    """
    duplicate_ids = (
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    deduped_docs = docs.join(duplicate_ids, "doc_id", "anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduped_docs.to(docs.schema)


def _profile_documents(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    shingle_sets = build_shingle_sets(docs["text"], shingle_words)
    row_offsets = np.arange(len(docs) + 1)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "fingerprint": to_binary_array(shingle_sets.fingerprints(), 2 * row_offsets),
        "signature": to_binary_array(
            shingle_sets.signatures(), SIGNATURE_SIZE * row_offsets
        ),
    }


def _with_weight_and_centrality(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each document's `weight` and its `centrality`, the sum of its group sizes over all trees.

    The original of many near duplicates tends to have high centrality.
    """
    weights = texts.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    total_group_size = F.sum("size").over(Window.partitionBy("doc_id"))
    return groups.join(weights, "doc_id").withColumn(
        "centrality", struct(total_group_size, "doc_id")
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    return ceil(zeroifnull(F.sum(weight)) / block_bytes)


def _build_anchor_cells(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each anchor's documents into cells, and replicate the anchor to each cell.

    The replicas are flagged with `is_guest`.
    """
    centres = add_group_aggregates(
        groups, ["group"], ["doc_id"], {"centre": F.max("centrality")}
    )
    members = centres.groupBy("doc_id", "weight").agg(
        F.max("centre")["doc_id"].alias("anchor")
    )
    block_counts = {"blocks": _block_count(col("weight"), block_bytes)}
    members = add_group_aggregates(members, ["anchor"], ["doc_id"], block_counts)
    assignments = members.select(
        xxhash64("anchor", pmod(xxhash64("doc_id"), "blocks")).alias("cell"),
        posexplode(array("doc_id", "anchor")).alias("as_anchor", "doc_id"),
    )
    return assignments.groupBy("cell", "doc_id").agg(
        (F.max("as_anchor") == 1).alias("is_anchor"),
        (F.min("as_anchor") == 1).alias("is_guest"),
    )


def _find_unresolved_groups(groups: DataFrame) -> DataFrame:
    """Return the members of groups with pairs that have been neither compared nor connected.

    A group's `core` is the component containing its centre; other members are flagged `is_loose`.
    Groups with the same core are the same cluster found by different trees, so they are merged.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    aggregates = {
        "core": max_by("root", "centrality"),
        "is_open": has_multiple_values("root") & has_multiple_values("cell"),
    }
    members = add_group_aggregates(
        groups, ["group"], ["doc_id"], aggregates, lambda stats: stats.filter("is_open")
    )
    return members.selectExpr(
        "core", "doc_id", "weight", "root != core AS is_loose"
    ).distinct()


def _flag_oversized_groups(members: DataFrame, max_weight: int) -> DataFrame:
    """Add `is_crowded`: whether the group's total weight outside its core exceeds `max_weight`."""
    is_oversized = F.sum(when(col("is_loose"), col("weight"))) > max_weight
    return add_group_aggregates(
        members, ["core"], ["doc_id"], {"is_crowded": is_oversized}
    )


def _build_probe_cells(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build cells that pair each probe with its whole group, skipping pairs of non-probe blocks."""
    is_probe = col("is_probe")
    block_counts = {
        "probe_blocks": _block_count(when(is_probe, col("weight")), block_bytes),
        "other_blocks": _block_count(when(~is_probe, col("weight")), block_bytes),
    }
    members = add_group_aggregates(
        members,
        ["core"],
        ["doc_id"],
        block_counts,
        lambda stats: stats.filter("probe_blocks > 0"),
    )

    id_hash = xxhash64("doc_id")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    block = when(is_probe, pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(id_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )
    assignments = members.select(
        "core", "doc_id", block.alias("own"), explode(paired_blocks).alias("other")
    )
    return assignments.select(
        xxhash64("core", least("own", "other"), greatest("own", "other")).alias("cell"),
        "doc_id",
        lit(False).alias("is_anchor"),
        lit(False).alias("is_guest"),
    )


def _compare_cells(
    texts: DataFrame, shingle_words: int, threshold: Fraction, seats: DataFrame
) -> DataFrame:
    """Find each document's component `root` within its cell: the anchor, or else the smallest id.

    `seats` holds the document-to-cell assignments.
    """

    def assign_roots(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
        doc_ids = cell["doc_id"].to_numpy()
        adjacency = build_shingle_sets(
            cell["text"].combine_chunks(), shingle_words
        ).links(threshold)
        roots = doc_ids[find_component_roots(adjacency | (doc_ids[:, None] == doc_ids))]
        return cell.select(["cell", "doc_id", "is_guest"]).append_column(
            "root", pa.array(roots)
        )

    return (
        seats.join(texts, "doc_id")
        .groupBy("cell")
        .applyInArrow(assign_roots, LINK_SCHEMA)
    )
