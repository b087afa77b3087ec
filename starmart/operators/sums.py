"""Exact sums of decimal literals with arbitrary precision and scale.

Each number is split into 18-digit *blocks*. Block 0 has 12 integer and 6 fractional digits, enough
for nearly every number; block `k` is scaled by 10 ** (18 * k). Blocks are summed as ordinary
decimals, which supports map-side and streaming aggregation, and carries are propagated once at the
end.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    repeat,
    reverse,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    substring,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)

from starmart.functions.numbers import (
    last_digit_exponent,
    extract_sign,
    extract_mantissa_digits,
)
from starmart.operators.columns import any_of

BLOCK_COLUMN = "digit_block"
WHOLE_DIGITS, SCALE = 12, 6
BLOCK_DIGITS = WHOLE_DIGITS + SCALE
TOTAL_TYPE = f"decimal(38,{SCALE})"
# Reserve two digits of headroom so that a sum that fits cannot overflow during carry propagation.
RESULT_TYPE = f"decimal(36,{SCALE})"
UNIT = Decimal(1).scaleb(-SCALE)
BLOCK_ZERO_PATTERN = (
    rf"\A *+[+-]?+[0-9]{{1,{WHOLE_DIGITS}}}+(?:\.[0-9]{{0,{SCALE}}}+)?+ *+\z"
)


def exact_sums(
    rows: DataFrame,
    keys: Sequence[str],
    numbers: Sequence[str],
    shuffle_once: bool = False,
) -> DataFrame:
    """Compute each group's `row_count`, plus a total and non-null count `<name>_cells` per column.

    The `numbers` columns must contain decimal literals or nulls. A total is the exact sum truncated
    toward zero to six decimal places, so rounding it to fewer matches rounding the exact sum. It is
    null if there is nothing to sum or it exceeds 30 integer digits. Each total uses separate
    columns throughout, so unused totals can be pruned from the aggregation.

    Carry propagation shuffles and sorts the groups a second time. `shuffle_once` skips this for
    groups whose numbers all fit in block 0, at the cost of a larger query plan.
    """
    if not (shuffle_once and keys):
        return combine_block_sums(sum_blocks(rows, keys, numbers), keys, numbers)
    has_long = any_of(
        _is_long_number(name, index) for index, name in enumerate(numbers)
    )
    blocks = sum_blocks(rows, keys, numbers, bool_or(has_long).alias("_has_long"))
    # Both branches read the same columns of `blocks`, so Spark scans and shuffles `rows` only once.
    multi_block_df = _collect_blocks_by_group(blocks.filter("_has_long"), keys, numbers)
    single_block_df = blocks.filter("NOT _has_long").withColumns(
        {name: _single_block(name) for name in numbers}
    )
    return _select_totals(
        multi_block_df.unionByName(single_block_df.select(*multi_block_df.columns)),
        keys,
        numbers,
    )


def sum_blocks(
    rows: DataFrame, keys: Sequence[str], numbers: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute additive partial sums for `exact_sums`, and `extra_aggs`, per group and block."""
    short_values, exploded_long_values, aggregates = _number_columns(tuple(numbers))
    exploded_df = rows.select(*keys, *numbers, *short_values).select(
        "*", exploded_long_values
    )
    for columns in _block_split_steps():
        exploded_df = exploded_df.withColumns(columns)
    return exploded_df.groupBy(*keys, BLOCK_COLUMN).agg(*aggregates, *extra_aggs)


def combine_block_sums(
    blocks: DataFrame, keys: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Combine the partial sums from `sum_blocks` into the final `exact_sums` result."""
    return _select_totals(
        _collect_blocks_by_group(blocks, keys, numbers), keys, numbers
    )


def _count_column_names(numbers: Sequence[str]) -> list[str]:
    return ["row_count", *(f"{name}_cells" for name in numbers)]


def _collect_blocks_by_group(
    blocks: DataFrame, keys: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per group, collecting the blocks of each column in `numbers`."""
    counts = (F.sum(name).alias(name) for name in _count_column_names(numbers))
    return blocks.groupBy(*keys).agg(
        *counts, *(_collect_blocks(name).alias(name) for name in numbers)
    )


def _select_totals(
    groups: DataFrame, keys: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    return groups.select(
        *keys,
        *_count_column_names(numbers),
        *(_combine_blocks(name).alias(name) for name in numbers),
    )


def _is_long_number(name: str, index: int) -> Column:
    return isnotnull(name) & isnull(f"_short_{index}")


@cache
def _number_columns(
    numbers: tuple[str, ...],
) -> tuple[list[Column], Column, list[Column]]:
    """Build the casts, explode expression and aggregates used by `sum_blocks`.

    Each row is emitted once for its short numbers, which match `BLOCK_ZERO_PATTERN`, and once more
    for each `_long` number.
    """
    long_value = col("_long")
    is_base_row = long_value.isNull()
    short_values = []
    long_values = [array(lit(None))]
    aggregates = [count_if(is_base_row).alias("row_count")]
    for index, name in enumerate(numbers):
        text = col(name)
        short_value = col(f"_short_{index}")
        short_text = when(text.rlike(BLOCK_ZERO_PATTERN), text)
        short_values.append(short_text.cast(TOTAL_TYPE).alias(f"_short_{index}"))
        tagged_value = struct(lit(index).alias("of"), text.alias("text"))
        long_values.append(
            when(_is_long_number(name, index), array(tagged_value)).otherwise(array())
        )
        amount = when(is_base_row, short_value).when(
            long_value.of == index, col("_amount")
        )
        aggregates += [
            F.sum(amount).alias(name),
            count(when(is_base_row, text)).alias(f"{name}_cells"),
        ]
    return short_values, explode(concat(*long_values)).alias("_long"), aggregates


@cache
def _block_split_steps() -> list[dict[str, Column]]:
    """Build the `withColumns` steps that explode a `_long` number into one row per block."""
    text, index = col("_long.text"), col("_index")
    padding = zeroifnull(pmod("_shift", lit(BLOCK_DIGITS))).cast("int")
    reversed_digits = reverse(
        concat(extract_mantissa_digits(text), repeat(lit("0"), padding))
    )
    last_index = expr(f"(coalesce(length(_backwards), 1) - 1) DIV {BLOCK_DIGITS}")
    lowest_block = call_function("div", col("_shift") - padding, lit(BLOCK_DIGITS))
    digits = reverse(substring("_backwards", index * BLOCK_DIGITS + 1, BLOCK_DIGITS))
    return [
        {"_shift": last_digit_exponent(text) + SCALE},
        {"_backwards": reversed_digits},
        {"_index": explode(sequence(lit(0), last_index.cast("int")))},
        {
            BLOCK_COLUMN: when(text.isNull(), 0).otherwise(lowest_block + index),
            "_amount": concat(extract_sign(text), digits, lit(f"e-{SCALE}")).cast(
                TOTAL_TYPE
            ),
        },
    ]


def _make_block(index: Column, amount: Column) -> Column:
    return struct(
        index.cast("bigint").alias("block"), amount.cast(TOTAL_TYPE).alias("amount")
    )


@cache
def _collect_blocks(name: str) -> Column:
    """Collect block 0 as `middle` and the remaining non-zero blocks, ascending, as `others`."""
    is_block_zero = col(BLOCK_COLUMN).eqNullSafe(0)
    amount = col(name)
    other_blocks = collect_list(
        when(~is_block_zero & (amount != 0), _make_block(col(BLOCK_COLUMN), amount))
    )
    block_zero = zeroifnull(F.max(when(is_block_zero, amount)))
    blocks = struct(
        block_zero.alias("middle"), sort_array(other_blocks).alias("others")
    )
    return when(F.sum(f"{name}_cells") > 0, blocks)


@cache
def _single_block(name: str) -> Column:
    """Build the same struct as `_collect_blocks` for a group that has only block 0."""
    other_blocks = array().cast(f"array<struct<block: bigint, amount: {TOTAL_TYPE}>>")
    blocks = struct(zeroifnull(name).alias("middle"), other_blocks.alias("others"))
    return when(col(f"{name}_cells") > 0, blocks)


@cache
def _combine_blocks(name: str) -> Column:
    block_zero = col(name).middle
    other_blocks = col(name).others
    zero = lit(0)
    high_blocks = reverse(F.filter(other_blocks, lambda x: x.block > 0))
    high_blocks = array_append(high_blocks, _make_block(zero, block_zero))
    high_sum = aggregate(high_blocks, _make_block(zero, zero), _add_higher_blocks)
    low_blocks = array_append(F.filter(other_blocks, lambda x: x.block < 0), high_sum)
    combined_sum = aggregate(
        low_blocks,
        _make_block(zero, zero).withField("tail", lit(0.0)),
        _propagate_carry,
        _truncate_total,
    )
    # A block index that overflowed is null and sorts first, which makes the total null.
    total = when(size(other_blocks) == 0, block_zero).when(
        other_blocks[0].block.isNotNull(), combined_sum
    )
    return total.try_cast(RESULT_TYPE)


def _add_higher_blocks(above: Column, block: Column) -> Column:
    """Add all higher blocks to `block`. The amount stays null once it has overflowed."""
    shifted = try_multiply(above.amount, lit(Decimal(10**BLOCK_DIGITS)))
    carry = when(above.amount == 0, above.amount).when(
        above.block == block.block + 1, shifted
    )
    return _make_block(block.block, try_add(block.amount, carry))


def _propagate_carry(below: Column, block: Column) -> Column:
    """Add the carry from all lower blocks to `block`. `tail` is the sign of the remainder."""
    is_adjacent = below.block + 1 == block.block
    limit = lit(Decimal(10**WHOLE_DIGITS))
    carry = when(is_adjacent, call_function("div", below.amount, limit)).otherwise(
        0
    ) * lit(UNIT)
    remainder = when(is_adjacent, below.amount % limit).otherwise(below.amount)
    remainder_sign = when(remainder != 0, signum(remainder)).otherwise(below.tail)
    return _make_block(block.block, try_add(block.amount, carry)).withField(
        "tail", remainder_sign
    )


def _truncate_total(total: Column) -> Column:
    """Truncate toward zero, adjusting by one `UNIT` if the remainder has the opposite sign."""
    adjustment = when(
        total.tail * signum(total.amount) < 0, total.tail.cast("int")
    ).otherwise(0)
    return (total.amount + adjustment * lit(UNIT)).cast(TOTAL_TYPE)
