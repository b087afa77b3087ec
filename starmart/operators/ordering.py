"""Row numbers and running totals that avoid moving a whole table or group to one partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from starmart.operators.joins import join_null_safe
from starmart.session import materialize

# Number of low bits monotonically_increasing_id uses for a row's position within its partition.
ROW_POSITION_BITS = 33


def add_row_number(
    df: DataFrame, name: str, order_by: Sequence[str | Column] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, or in input order if it is empty.

    Each range partition numbers its own rows, offset by the row count of preceding partitions.
    """
    sorted_df = range_partition_and_sort(df, order_by)
    row_number = col("_id").bitwiseAND((1 << ROW_POSITION_BITS) - 1) + start
    if len(sorted_df._jdf.inputFiles()) > 1:
        offset, _ = _compute_partition_offsets(sorted_df, lit(1))
        row_number += offset
    return sorted_df.withColumn(name, row_number).drop("_id", "_range")


def add_exclusive_prefix_sum(
    df: DataFrame, value: str, weight: str, name: str
) -> tuple[DataFrame, int]:
    """For a histogram with one row per `value`, add the total `weight` of all smaller values.

    Also returns the total weight of the histogram.
    """
    sorted_df = range_partition_and_sort(df, [value])
    offset, total = _compute_partition_offsets(sorted_df, col(weight))
    running_total = F.sum(weight).over(_cumulative_window(["_range"], value))
    return (
        sorted_df.withColumn(name, offset + running_total - col(weight)).drop(
            "_id", "_range"
        ),
        total,
    )


def add_running_totals(
    histogram: DataFrame, keys: Sequence[str], value: str, counts: Sequence[str]
) -> DataFrame:
    """Add running totals (`<count>_so_far`) and group totals (`<count>_overall`) for `counts`.

    `histogram` must have one row per `keys` and integer `value`, and is scanned twice. Counts are
    summed first within blocks of values that share their upper 16 bits and then across blocks, so
    no window partition exceeds 65,536 rows regardless of group size.
    """
    block_keys = [*keys, "_block"]
    bucketed_df = histogram.withColumn("_block", shiftright(value, 16))
    across_blocks = _cumulative_window(keys, "_block")
    within_block = _cumulative_window(block_keys, value)
    group_window = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = bucketed_df.groupBy(*block_keys).agg(
        *(F.sum(count).alias(count) for count in counts)
    )
    block_totals = block_totals.select(
        *block_keys,
        *(
            (F.sum(count).over(across_blocks) - col(count)).alias(f"{count}_so_far")
            for count in counts
        ),
        *(
            F.sum(count).over(group_window).alias(f"{count}_overall")
            for count in counts
        ),
    )
    running_totals = {
        f"{count}_so_far": col(f"{count}_so_far") + F.sum(count).over(within_block)
        for count in counts
    }
    return (
        join_null_safe(bucketed_df, block_totals, block_keys)
        .withColumns(running_totals)
        .drop("_block")
    )


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort into balanced range partitions, adding the partition ID `_range` and an ascending `_id`.

    The result is materialized because range bounds are sampled, so recomputing could move rows.
    """
    if order_by:
        # Break ties by input partition so that a skewed sort key can span many range partitions.
        df = df.withColumn("_origin", spark_partition_id()).orderBy(
            *order_by, "_origin"
        )
    indexed_df = df.withColumn("_id", monotonically_increasing_id()).drop("_origin")
    materialized_df = materialize(indexed_df, "sorted-ranges")
    return materialized_df.withColumn(
        "_range", shiftright("_id", ROW_POSITION_BITS).cast("int")
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the total weight preceding each row's partition, and the grand total.

    Collects one sum per partition to the driver.
    """
    weights = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(index, 0) for index in range(max(weights, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_weights, initial=0)
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range"), total
