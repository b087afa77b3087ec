"""Incremental loads that merge each drop into the loan tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from starmart.functions.dates import date_literal
from starmart.operators.constraints import BROKEN_RULES, split_by_rules
from starmart.operators.ordering import add_row_number
from starmart.operators.versions import get_latest_records, build_scd2_history
from starmart.plans.loans.sheet import ACADEMIC_YEAR, filter_rows_with_measures
from starmart.plans.loans.star import to_fact_rows, aggregate_school_quarters
from starmart.plans.schema import (
    DIM_SCHOOL,
    FACT_STUDENT_LOAN,
    LOAN_KEY,
    LOAN_MEASURES,
    SCHOOL_COLUMNS,
)
from starmart.session import checkpoint
from starmart.sources.landing import iter_pending_drops
from starmart.sources.store import KeyedTable, StoredTable

SCHOOL_ATTRIBUTES = tuple(name for name in SCHOOL_COLUMNS if name != "ope_id")

# Merged rows must be complete and have a unique key; string length limits are not enforced here.
MERGE_SPEC = replace(
    FACT_STUDENT_LOAN,
    surrogate_key=None,
    fields=tuple(replace(field, max_length=None) for field in FACT_STUDENT_LOAN.fields),
)


def school_history(sheet: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of school attributes, by `written_at` rather than drop date."""
    versions = filter_rows_with_measures(sheet).select(
        *SCHOOL_COLUMNS, "written_at", "row_id"
    )
    versions = get_latest_records(
        versions.dropna(subset="written_at"), ["ope_id", "written_at"], ["row_id"]
    )
    return build_scd2_history(versions, "ope_id", "written_at", SCHOOL_ATTRIBUTES)


class CurrentSchools:
    """SCD Type 1 dimension with the latest attributes and a stable surrogate key per school id."""

    RECENCY = ("written_at", "source_row_id")

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{DIM_SCHOOL.schema}, first_drop date, written_at timestamp_ntz, source_row_id bigint"
        self.table = KeyedTable(
            spark, f"{root}/dim_school", ["ope_id"], self.RECENCY, schema
        )

    def catch_up(self, sheet: DataFrame) -> None:
        """Apply the pending drops in `sheet` in date order."""
        for drop_date, schools in iter_pending_drops(
            sheet, self.table, self._newest_descriptions
        ):
            self._upsert(schools, drop_date)

    def read(self) -> DataFrame:
        """Read the stored school dimension."""
        columns = (
            "ope_id",
            "school_skey",
            *SCHOOL_ATTRIBUTES,
            "first_drop",
            "source_row_id",
        )
        return self.table.read().select(*columns)

    def _newest_descriptions(self, sheet: DataFrame) -> DataFrame:
        rows = filter_rows_with_measures(sheet).withColumnRenamed(
            "row_id", "source_row_id"
        )
        return checkpoint(
            get_latest_records(
                rows.select(*SCHOOL_COLUMNS, *self.RECENCY), ["ope_id"], self.RECENCY
            )
        )

    def _upsert(self, schools: DataFrame, drop_date: date) -> None:
        """Insert new schools and update existing ones. Older rows never overwrite newer ones."""
        existing = self.table.read().select("ope_id", "school_skey", "first_drop")
        incoming = checkpoint(schools.join(existing, "ope_id", "left"))
        is_new = col("school_skey").isNull()
        max_key = self.table.read_unmerged().agg(F.max("school_skey")).first()[0] or 0
        inserts = add_row_number(
            incoming.filter(is_new), "school_skey", ["ope_id"], max_key + 1
        )
        inserts = inserts.withColumn("first_drop", date_literal(drop_date))
        self.table.upsert(
            inserts.unionByName(incoming.filter(~is_new)), drop_date.isoformat()
        )


class RestatedLoans:
    """Quarterly fact table where later drops restate earlier ones. Invalid rows are quarantined."""

    def __init__(
        self, spark: SparkSession, root: str, academic_year: str = ACADEMIC_YEAR
    ):
        fact_schema = (
            f"{MERGE_SPEC.schema}, first_drop date, changed_drop date, restatements int"
        )
        quarantine_schema = (
            f"{MERGE_SPEC.schema}, {BROKEN_RULES} array<string>, drop_date date"
        )
        path = f"{root}/fact_student_loan"
        self.fact = KeyedTable(spark, path, LOAN_KEY, ["restatements"], fact_schema)
        self.set_aside = StoredTable(spark, f"{root}/set_aside", quarantine_schema)
        self.academic_year = academic_year

    def catch_up(self, sheet: DataFrame) -> None:
        """Apply the pending drops in `sheet` in date order."""
        for drop_date, (valid_rows, invalid_rows) in iter_pending_drops(
            sheet, self.fact, self._judge
        ):
            quarantined = invalid_rows.withColumn("drop_date", date_literal(drop_date))
            self.set_aside.append(quarantined, drop_date.isoformat())
            self._merge(valid_rows, drop_date)

    def _judge(self, sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
        fact_rows = checkpoint(
            to_fact_rows(aggregate_school_quarters(sheet), self.academic_year)
        )
        return split_by_rules(fact_rows, MERGE_SPEC)

    def _merge(self, valid_rows: DataFrame, drop_date: date) -> None:
        """Insert the drop's new rows and update those whose measures changed."""
        current_drop = date_literal(drop_date)
        measures = struct(*LOAN_MEASURES)
        existing = self.fact.read().select(
            *LOAN_KEY, measures.alias("stored_measures"), "first_drop", "restatements"
        )
        changes = (
            valid_rows.join(existing, list(LOAN_KEY), "left")
            .filter(~measures.eqNullSafe(col("stored_measures")))
            .select(
                *LOAN_KEY,
                *LOAN_MEASURES,
                coalesce("first_drop", current_drop).alias("first_drop"),
                current_drop.alias("changed_drop"),
                zeroifnull(col("restatements") + 1).alias("restatements"),
            )
        )
        self.fact.upsert(changes, drop_date.isoformat())
