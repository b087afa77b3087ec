"""Probe selection: choose the few members of a large candidate group to compare with all others.

Pages generated from one template are similar enough to share a group in every tree, yet most are
not near duplicates, and comparing all pairs would take quadratic time. A shingle unique to one
document cannot contribute to any overlap, which bounds a shingle set's *reach*: the size of the
largest set it can still match. Two sets whose reaches are both below their own sizes never match.
This is the length filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008), applied to the shared shingles of each set. The filter is exact: no match is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.batches import Columns, map_batches
from starmart.llm.shingles import build_shingle_sets
from starmart.operators.joins import add_group_aggregates
from starmart.session import materialize

# Prevents floating-point rounding from pruning a match that is exactly at the threshold.
ROUNDING_MARGIN = 1e-3


def compute_reaches(
    texts: DataFrame, profiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `reach` per document, for matches within `texts`.

    `profiles` has the `n_shingles` and `fingerprint` of every text. A document with several shingle
    sets gets the size of the smallest and a null reach, meaning unbounded.
    """
    shingles = map_batches(
        texts, partial(_find_shingle_owners, shingle_words), "shingle long, doc_id long"
    )
    sole_doc_id = when(count("*") == 1, F.min("doc_id")).alias("doc_id")
    exclusive_counts = (
        shingles.groupBy("shingle").agg(sole_doc_id).dropna().groupBy("doc_id").count()
    )

    fingerprint_hash = xxhash64("fingerprint")
    set_sizes = (
        profiles.join(texts, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(
            F.min("n_shingles").alias("n_shingles"),
            (F.min(fingerprint_hash) == F.max(fingerprint_hash)).alias("is_one"),
        )
    )
    shared_count = col("n_shingles") - zeroifnull("count")
    reach = floor(shared_count * (1 + 1 / threshold) + ROUNDING_MARGIN) - col(
        "n_shingles"
    )
    return set_sizes.join(exclusive_counts, "doc_id", "left").select(
        "doc_id", "n_shingles", when(col("is_one"), reach).alias("reach")
    )


def select_probes(members: DataFrame, reaches: DataFrame) -> DataFrame:
    """Add `is_probe` so that every matching pair with an `is_loose` member includes a probe.

    `members` has `core` (the group key), `doc_id` and `is_loose`. A loose set with short reach
    (below its own size) can only match a smaller set with long reach, so either it or all such
    smaller sets must be probes. Each group uses the size cutoff (`line`) that minimises its probe
    count. A member missing from `reaches` is treated as a possible match for any other.
    """
    members_with_reach = materialize(members.join(reaches, "doc_id", "left"), "reaches")
    is_loose = col("is_loose")
    size = zeroifnull("n_shingles")
    reach = col("reach")
    has_short_reach = coalesce(reach < size, lit(False))

    cutoff = when(is_loose, reach).otherwise(size).alias("line")
    probe_deltas = (
        members_with_reach.filter(is_loose == has_short_reach)
        .groupBy("core", cutoff)
        .agg(F.sum(when(is_loose, -1).otherwise(1)).alias("change"))
    )
    # Each window partition has one row per set size, regardless of the group's member count.
    cumulative_delta = F.sum("change").over(Window.partitionBy("core").orderBy("line"))
    candidate_cutoffs = probe_deltas.withColumn("change", cumulative_delta).filter(
        "change < 0"
    )
    best_cutoffs = candidate_cutoffs.groupBy("core").agg(
        F.min(struct("change", "line")).line.alias("line")
    )

    members_with_cutoff = add_group_aggregates(
        members_with_reach,
        ["core"],
        ["doc_id"],
        {},
        lambda groups: groups.join(best_cutoffs, "core", "left"),
    )
    is_pruned = coalesce(has_short_reach & (reach <= col("line")), lit(False))
    # Members missing from `reaches` must be replacement probes even when the cutoff is negative.
    is_within_cutoff = coalesce("n_shingles", "line") <= col("line")
    is_replacement_probe = coalesce(~has_short_reach & is_within_cutoff, lit(False))
    is_probe = (
        when(is_loose, ~is_pruned).otherwise(is_replacement_probe).alias("is_probe")
    )
    return materialize(members_with_cutoff.select(*members.columns, is_probe), "probes")


def _find_shingle_owners(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    """Return each distinct shingle in a batch with its `doc_id`, or null if several texts share it."""
    shingle_sets = build_shingle_sets(docs["text"], shingle_words)
    shingles, first_indices, counts = np.unique(
        shingle_sets.hashes, return_index=True, return_counts=True
    )
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), shingle_sets.sizes)[first_indices]
    return {
        "shingle": shingles.view(np.int64),
        "doc_id": pa.array(doc_ids, mask=counts > 1),
    }
