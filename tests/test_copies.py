"""Test hash-based detection of possible duplicate rows."""

import pytest
from pyspark.sql.functions import col, nullifzero

from starmart.operators import copies
from starmart.plans.banking.queries import bank_cleaning_audit
from tests.odd_tables import DROP_DATES, make_contact


@pytest.mark.parametrize(
    "filter_words, most_flagged", [(copies.FILTER_WORDS, 1_010), (1, 10_500)]
)
def test_flags_all_duplicates_even_with_saturated_filter(
    spark, monkeypatch, filter_words, most_flagged
):
    monkeypatch.setattr(copies, "FILTER_WORDS", filter_words)
    df = spark.range(10_500).select(nullifzero(col("id") % 10_000).alias("key"))
    rows = copies.flag_possible_duplicates(df, ["key"], "may_repeat").collect()
    assert len(rows) == 10_500
    assert all(is_flagged for key, is_flagged in rows if key is None or key < 500)
    assert sum(is_flagged for _, is_flagged in rows) <= most_flagged


def count_shuffle_rows(node):
    """Return the total number of shuffle records written by a physical plan's exchanges."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffle_rows(node.plan())
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffle_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_audit_shuffles_only_possible_duplicates(run_on):
    originals = [make_contact(0, balance=str(n)) for n in range(2_000)]
    duplicates = [
        originals[0],
        *({**row, "drop_date": DROP_DATES[1]} for row in originals[:3]),
    ]
    # Spark's hash skips nulls, so these two rows differ but have the same hash.
    hash_collisions = [
        make_contact(0, DROP_DATES[1], job="a", marital=None),
        make_contact(0, DROP_DATES[1], job=None, marital="a"),
    ]
    audit_df = run_on(
        bank_cleaning_audit, bank_contacts=[*originals, *duplicates, *hash_collisions]
    )
    counts = {
        row.drop_date: (row.total_rows, row.repeated_rows) for row in audit_df.collect()
    }
    assert counts == {DROP_DATES[0]: (2_001, 1), DROP_DATES[1]: (5, 3)}
    assert 0 < count_shuffle_rows(audit_df._jdf.queryExecution().executedPlan()) < 50
