"""Validate approximate aggregates against exact results and ML models against holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.plans.banking import queries as banking
from starmart.plans.banking import sql as banking_sql
from starmart.plans.banking.cleaning import clean_contacts
from starmart.plans.banking.imputation import impute_education
from starmart.plans.banking.propensity import score_latest_drop
from starmart.plans.warehouse import queries as warehouse
from starmart.plans.warehouse import sql as warehouse_sql
from starmart.sources.landing import read_landing
from starmart.sources.store import StoredTable
from tests import odd_tables
from tests.helpers import assert_rows, run_sql
from tests.odd_tables import DROP_DATES, make_contact


def query_clean_rows(data_dir, columns):
    return run_sql(f"{banking_sql.WITH_CLEAN} SELECT {columns} FROM clean", data_dir)[1]


def override_latest_drop(raw_df, **overrides):
    is_latest = col("drop_date") == lit(DROP_DATES[-1].isoformat()).cast("date")
    return raw_df.withColumns(
        {
            name: when(is_latest, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_approx_key_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(warehouse_sql.EXACT_KEY_COUNTS, data_dir)
    estimates = {
        row[:3]: row[3]
        for row in warehouse.approx_key_counts(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for job, marital, *amounts in query_clean_rows(
        data_dir, "job, marital, balance, duration"
    ):
        for measure, amount in zip(["balance", "duration"], amounts):
            if marital is not None and amount is not None:
                values[job, marital, measure].append(float(amount))
    estimates = banking.approx_segment_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*group, percent) for group in values for percent in (25, 50, 75, 90, 99)
    )
    for row in estimates:
        ordered = sorted(values[row[:3]])
        min_rank = bisect_left(ordered, row.estimate) + 1
        max_rank = bisect_right(ordered, row.estimate)
        tolerance = 0.005 * len(ordered) + 1
        assert row.value_count == len(ordered) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percent * len(ordered) / 100
            <= max_rank + tolerance
        )


def test_propensity_model_beats_base_rate_on_holdout(spark, sample_dir, tmp_path):
    rows = query_clean_rows(sample_dir, "row_id, drop_date, subscribed")
    latest_date = max(day for _, day, _ in rows)
    scored = banking.subscription_propensity(spark, sample_dir, str(tmp_path)).collect()
    holdout_labels = [(row_id, y) for row_id, day, y in rows if day == latest_date]
    assert sorted(row[:2] for row in scored) == sorted(holdout_labels)

    pos, neg = (
        np.array([r.score for r in scored if r.subscribed is y]) for y in (True, False)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    log_loss = -np.log(np.concatenate([pos, 1 - neg])).mean()
    base_rate = np.mean(
        [y for _, day, y in rows if day < latest_date and y is not None]
    )
    assert auc >= 0.66
    assert log_loss < -np.average(
        np.log([base_rate, 1 - base_rate]), weights=[len(pos), len(neg)]
    )
    metrics = StoredTable(spark, f"{tmp_path}/propensity/quality").read().first()
    assert (metrics.auc, metrics.log_loss) == pytest.approx((auc, log_loss))


def test_post_call_columns_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    raw_df = read_landing(spark, odd_dir, "bank_contacts")
    modified_df = override_latest_drop(raw_df, y="yes", duration="9999")
    before, after = (
        dict(score_latest_drop(df, str(tmp_path)).select("row_id", "score").collect())
        for df in (raw_df, modified_df)
    )
    assert before == after and all(0 <= score <= 1 for score in before.values())


def test_models_handle_empty_training_set(spark, tmp_path):
    rows = [make_contact(1), make_contact(2, y=None, age=None)]
    data_dir = odd_tables.write(tmp_path, {"bank_contacts": rows})
    assert_rows(
        banking.subscription_propensity(spark, data_dir),
        [(1, False, 0.5), (2, None, 0.5)],
    )
    null_predictions = [(1, "primary", None), (2, "primary", None)]
    assert_rows(banking.education_imputation(spark, data_dir), null_predictions)
    assert_rows(banking.contact_clusters(spark, data_dir), [(1, 0, 0.0)])


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    rows = [make_contact(n, age=str(30 + n % 2)) for n in range(9)]
    result_df = banking.contact_clusters(
        spark, odd_tables.write(tmp_path, {"bank_contacts": rows})
    )
    sizes_df = result_df.groupBy("cluster_id").agg(
        count("*"), F.max("squared_distance")
    )
    assert_rows(sizes_df.drop("cluster_id"), [(4, 0.0), (5, 0.0)])


@pytest.mark.parametrize(
    "job",
    [
        banking.subscription_propensity,
        banking.education_imputation,
        banking.contact_clusters,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, job):
    assert_rows(job(spark, empty_dir), [])


def test_imputation_accuracy_meets_per_job_mode_baseline(spark, sample_dir, tmp_path):
    rows = query_clean_rows(sample_dir, "row_id, drop_date, job, education")
    latest_date = max(day for _, day, _, _ in rows)
    labeled = [row for row in rows if row[3] != "unknown_group"]
    train_counts = Counter(
        (job, education) for _, day, job, education in labeled if day < latest_date
    )
    mode_by_job = dict(pair for pair, _ in reversed(train_counts.most_common()))
    holdout = [
        (row_id, job, education)
        for row_id, day, job, education in labeled
        if day == latest_date
    ]

    result = banking.education_imputation(spark, sample_dir, str(tmp_path)).collect()
    predicted = {row.row_id: row.predicted_education for row in result}
    assert len(result) == len(predicted) == len(rows) - len(labeled) + len(holdout)
    assert set(predicted.values()) <= {education for _, education in train_counts}
    accuracy = np.mean(
        [predicted[row_id] == education for row_id, _, education in holdout]
    )
    assert (
        accuracy
        >= np.mean([mode_by_job.get(job) == level for _, job, level in holdout]) - 0.01
    )
    metrics_df = StoredTable(spark, f"{tmp_path}/education/quality").read()
    assert_rows(metrics_df, [(len(holdout), float(accuracy))])


def test_holdout_labels_do_not_leak_into_imputation(spark, odd_dir, tmp_path):
    raw_df = read_landing(spark, odd_dir, "bank_contacts")
    before_df, after_df = (
        impute_education(clean_contacts(df), str(tmp_path)).drop("education")
        for df in (raw_df, override_latest_drop(raw_df, education="other"))
    )
    assert_rows(after_df, before_df.dropna().collect())


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clustering_converges_with_low_inertia(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    rows = query_clean_rows(data_dir, "row_id, age, balance, duration, campaign")
    rows = sorted(row for row in rows if None not in row)
    points = np.array([row[1:] for row in rows], dtype=float)
    points[:, 1:] = np.sign(points[:, 1:]) * np.log1p(np.abs(points[:, 1:]))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    result = sorted(banking.contact_clusters(spark, data_dir, str(tmp_path)).collect())
    assert [row.row_id for row in result] == [row[0] for row in rows]
    labels = np.array([row.cluster_id for row in result])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        [row.squared_distance for row in result], assigned_sq_dists, atol=1e-9
    )
    assert (
        assigned_sq_dists.mean() <= 2.1
        and (assigned_sq_dists == sq_dists.min(axis=1)).mean() >= 0.95
    )
    summary_df = StoredTable(spark, f"{tmp_path}/segments/clusters").read()
    assert_rows(
        summary_df.select("cluster_id", "total_contacts"),
        Counter(labels.tolist()).items(),
    )
