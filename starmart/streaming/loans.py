"""Streaming job for incoming loan sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.sums import BLOCK_COLUMN, combine_block_sums, sum_blocks
from starmart.plans.loans.sheet import (
    SHEETS_SCHEMA,
    cast_measures,
    from_landing,
    unpivot_quarters,
)
from starmart.plans.schema import LOAN_MEASURES
from starmart.streaming.job import LARGE_STATE_SETTINGS, RunningTotals

SCHOOL_QUARTER_KEY = ("ope_id", "quarter_n")


class LoanTotals(RunningTotals):
    """Maintain running totals of the four loan measures by school id and quarter.

    State and stored totals keep full precision, so results do not depend on batch boundaries.
    """

    arrival_schema = SHEETS_SCHEMA
    settings = LARGE_STATE_SETTINGS
    key = (*SCHOOL_QUARTER_KEY, BLOCK_COLUMN)

    def transform(self, df: DataFrame) -> DataFrame:
        return sum_blocks(
            unpivot_quarters(from_landing(df)), SCHOOL_QUARTER_KEY, LOAN_MEASURES
        )

    def result(self) -> DataFrame:
        totals_df = cast_measures(
            combine_block_sums(self.totals.read(), SCHOOL_QUARTER_KEY, LOAN_MEASURES)
        )
        return totals_df.selectExpr(
            *SCHOOL_QUARTER_KEY, "row_count AS line_count", *LOAN_MEASURES
        )
