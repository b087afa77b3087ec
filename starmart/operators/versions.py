"""Deduplicate to the latest record per key, and build SCD Type 2 history from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from starmart.operators.ordering import range_partition_and_sort


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest `order_by` values per key, treating null as oldest.

    This uses an aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def build_scd2_history(
    change_log: DataFrame, key: str, time_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from one row per non-null `key` and `time_column`.

    A version starts whenever the attributes differ from the previous row. The result has the key,
    `version_no`, the attributes, `valid_from`, `valid_to` and `is_current`.

    To handle key skew, the sorted log is split into balanced range partitions that are processed
    in parallel. The per-key window sees only one summary row per range.
    """
    range_keys = [key, "_range"]
    range_window = Window.partitionBy(*range_keys).orderBy(time_column)
    states = change_log.select(key, time_column, struct(*attributes).alias("_state"))
    has_changed = col("_state") != lag("_state").over(range_window)
    flagged_df = range_partition_and_sort(states, [key, time_column]).withColumn(
        "_differs", has_changed
    )

    version_starts = flagged_df.join(
        _compute_range_boundaries(flagged_df, key, time_column), range_keys
    ).filter(coalesce("_differs", "_opens_version"))
    version_no = col("_versions_before") + row_number().over(range_window)
    valid_to = coalesce(lead(time_column).over(range_window), "_next_start")
    return version_starts.select(
        key,
        version_no.cast("int").alias("version_no"),
        "_state.*",
        col(time_column).alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())


def _compute_range_boundaries(
    flagged_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Compute the metadata needed to continue a key's versions across range partitions.

    For each key and range, returns whether its first row starts a version, how many versions
    started in earlier ranges, and when the first version after the range starts.
    """
    range_summaries = flagged_df.groupBy(key, "_range").agg(
        F.min(time_column).alias("_first_moment"),
        min_by("_state", time_column).alias("_first_state"),
        max_by("_state", time_column).alias("_last_state"),
        count_if("_differs").alias("_changes"),
        F.min(when(col("_differs"), col(time_column))).alias("_first_change"),
    )
    asc_window = Window.partitionBy(key).orderBy("_range")
    desc_window = Window.partitionBy(key).orderBy(desc("_range"))
    preceding_frame = (Window.unboundedPreceding, -1)
    opens_version = col("_opens_version")
    version_count = col("_changes") + opens_version.cast("int")
    first_start = when(opens_version, col("_first_moment")).otherwise(
        col("_first_change")
    )
    return range_summaries.withColumn(
        "_opens_version",
        ~col("_first_state").eqNullSafe(lag("_last_state").over(asc_window)),
    ).select(
        key,
        "_range",
        opens_version,
        zeroifnull(
            F.sum(version_count).over(asc_window.rowsBetween(*preceding_frame))
        ).alias("_versions_before"),
        F.min(first_start)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("_next_start"),
    )
