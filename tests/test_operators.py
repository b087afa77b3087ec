"""Test the distributed operators against brute-force results and on skewed input."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    when,
)

from starmart.operators import joins
from starmart.operators.columns import (
    MissingColumnsError,
    drop_columns,
    normalize_headers,
    sanitize_sink_columns,
)
from starmart.operators.components import connected_components
from starmart.operators.constraints import summarize_violations, split_by_rules
from starmart.operators.ordering import (
    add_running_totals,
    add_exclusive_prefix_sum,
    add_row_number,
)
from starmart.operators.reshape import pivot_sum, unpivot
from starmart.operators.tables import Field, TableSpec, conform_to_spec
from starmart.operators.versions import get_latest_records, build_scd2_history
from starmart.session import create_literal_df
from tests.helpers import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture
def frame(spark):
    def make_df(rows, schema):
        columns = [field.split()[0] for field in schema.split(", ")]
        return create_literal_df(
            spark, (dict(zip(columns, row)) for row in rows), schema
        ).repartition(4)

    return make_df


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_row_numbers_are_ordered_and_consecutive(frame):
    rng = random.Random(1)
    values = [
        rng.choice([None, "😀", "\uffff", str(rng.randrange(99))]) for _ in range(500)
    ]
    numbered_df = add_row_number(
        frame(zip(values), "value string"), "n", ["value"], start=11
    )
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    assert_rows(numbered_df, zip(sorted_values, range(11, 511)))


def test_row_numbering_distributes_duplicate_keys_across_partitions(spark):
    duplicates_df = spark.range(0, 16_000, numPartitions=16).select(
        (col("id") * 0).alias("value")
    )
    numbered_df = add_row_number(duplicates_df, "n", ["value"])
    assert tuple(numbered_df.agg(count_distinct("n"), F.max("n")).first()) == (
        16_000,
        16_000,
    )
    assert get_max_partition_size(numbered_df) <= 4_000


def test_exclusive_prefix_sum_spans_range_partitions(frame):
    weights = {value: value % 7 for value in range(-100, 100)}
    result_df, total = add_exclusive_prefix_sum(
        frame(weights.items(), "v int, w bigint"), "v", "w", "below"
    )
    assert total == sum(weights.values())
    expected = [
        (v, w, sum(weights[u] for u in weights if u < v)) for v, w in weights.items()
    ]
    assert_rows(result_df, expected)


def test_running_totals_span_buckets(frame):
    values = [-(2**31), -65_537, -1, 0, 1, 65_535, 65_536, 2**31 - 1]
    rows = [
        (group, value, n + 1) for group in ("a", None) for n, value in enumerate(values)
    ]
    totals_df = add_running_totals(
        frame(rows, "g string, v int, n bigint"), ["g"], "v", ["n"]
    )
    assert_rows(totals_df, [(g, v, n, n * (n + 1) // 2, 36) for g, v, n in rows])


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_lookup_is_null_safe_left_join(frame, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup = {
        ("a", 1): "hot",
        (None, 1): "half null",
        (None, None): "null",
        ("z", 9): "unused",
    }
    keys = [("a", 1)] * 300 + [(None, None)] * 100 + [(None, 1), ("a", None), ("b", 2)]
    lookup_df = frame(
        [(*key, label) for key, label in lookup.items()],
        "x string, y int, label string",
    )
    joined_df = joins.join_lookup(frame(keys, "x string, y int"), lookup_df, ["x", "y"])
    assert_rows(joined_df, [(*key, lookup.get(key)) for key in keys])


def test_large_lookup_join_salts_skewed_key(spark, monkeypatch, request):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    join_key = when(col("id") % 10 > 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 32_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(-1, 32_000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.filter(col("twice") == 2 * col("key")).count() == 32_000
    assert get_max_partition_size(joined_df) < 16_000


def test_get_latest_records_treats_null_as_oldest(frame):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        (None, None, 3, "z"),
    ]
    latest_df = get_latest_records(
        frame(rows, "k string, t int, id int, v string"), ["k"], ["t", "id"]
    )
    assert_rows(latest_df, rows[2:])


def test_scd2_history_matches_sequential_changelog_replay(frame):
    rng = random.Random(2)
    start = datetime(1969, 12, 31, 23, 30)
    changelog, expected = [], []
    for key, size in [("hot", 400), ("calm", 30), ("single", 1)]:
        timestamps = [
            start + timedelta(seconds=s) for s in sorted(rng.sample(range(4_000), size))
        ]
        rows = [(key, ts, rng.choice(["a"] * 6 + ["b", None])) for ts in timestamps]
        changes = [next(run) for _, run in groupby(rows, key=lambda row: row[2])]
        end_times = [ts for _, ts, _ in changes[1:]] + [None]
        changelog += rows
        for version_no, ((_, valid_from, state), valid_to) in enumerate(
            zip(changes, end_times), 1
        ):
            expected.append(
                (key, version_no, state, valid_from, valid_to, valid_to is None)
            )
    history_df = build_scd2_history(
        frame(changelog, "k string, t timestamp_ntz, s string"), "k", "t", ["s"]
    )
    assert_rows(history_df, expected)


def test_scd2_history_distributes_single_key_burst_across_partitions(spark):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id / 10000) AS t"
    )
    changelog_df = spark.range(100_000).selectExpr(
        "'hot' AS k", timestamp_expr, "id DIV 2 AS s"
    )
    history_df = build_scd2_history(changelog_df, "k", "t", ["s"])
    assert get_max_partition_size(history_df) < 30_000
    assert_rows(
        history_df.agg(count("*"), bool_and(expr("version_no = s + 1"))),
        [(50_000, True)],
    )


def test_add_group_aggregates_distributes_skewed_group_across_partitions(spark):
    df = (
        spark.range(9_000)
        .selectExpr("id", "IF(id < 6000, -1, id DIV 3) AS k")
        .hint("merge")
    )
    result_df = joins.add_group_aggregates(df, ["k"], ["id"], {"size": count("*")})
    assert_rows(result_df.groupBy("size").count(), [(6_000, 6_000), (3, 3_000)])
    assert get_max_partition_size(result_df) < 3_500


def test_connected_components_handles_chains_stars_and_cycles(frame):
    nodes = random.Random(3).sample(range(1_000), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    cycle = nodes[380:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (cycle[1], cycle[0]), (5_000, 5_000)]
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert_rows(connected_components(frame(edges, "a int, b int"), "a", "b"), expected)


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert_rows(
        connected_components(edges_df, "a", "b").groupBy("root").count(), [(0, 20_000)]
    )


def test_unpivot_and_pivot_preserve_totals(frame):
    wide_df = frame(
        [("a", 1, None), ("a", 2, "5"), ("b", None, None)], "k string, x int, y string"
    )
    long_df = unpivot(wide_df, ["k"], ["x", "y"], "name", "cell")
    assert Counter(row.cell for row in long_df.collect()) == {
        None: 3,
        "1": 1,
        "2": 1,
        "5": 1,
    }
    pivot_spec = {"x": ("x", "cell"), "y": ("y", "cell")}
    totals_df = pivot_sum(
        long_df.withColumn("cell", col("cell").cast("int")), ["k"], "name", pivot_spec
    )
    assert_rows(totals_df, [("a", 3, 5), ("b", None, None)])


def test_column_name_normalization_and_validation(spark):
    df = spark.range(1).select("id", "id").toDF("Emp.Var.Rate", '"default"')
    assert normalize_headers(df).columns == ["emp_var_rate", '"default"']
    assert sanitize_sink_columns(df).columns == ["Emp_Var_Rate", "default"]
    with pytest.raises(MissingColumnsError, match="housing"):
        drop_columns(df, "housing")


SPEC = TableSpec(
    "example",
    (
        Field("code", max_length=2),
        Field("flag", "boolean", required=True, default=False),
    ),
    unique_key=("code",),
)


def test_defaults_fill_missing_columns_but_not_nulls(frame):
    assert_rows(conform_to_spec(frame([("a",)], "code string"), SPEC), [("a", False)])
    assert_rows(conform_to_spec(frame([(None,)], "flag boolean"), SPEC), [(None, None)])


def test_rows_are_split_by_constraint_violations(frame):
    valid_rows = [(None, True), (None, True), ("😀😀", True), ("a ", False)]
    df = frame(
        [*valid_rows, ("a", True), ("a", None), ("abc", True)],
        "code string, flag boolean",
    )
    valid_df, rejected_df = split_by_rules(df, SPEC)
    assert_rows(valid_df, valid_rows)
    assert_rows(
        rejected_df,
        [
            ("a", True, ["unique(code)"]),
            ("a", None, ["not_null(flag)", "unique(code)"]),
            ("abc", True, ["max_length(code)"]),
        ],
    )
    violated_rules = ["max_length(code)", "not_null(flag)", "unique(code)"]
    assert_rows(summarize_violations(df, SPEC), [("example", 7, violated_rules)])
    assert_rows(summarize_violations(valid_df, SPEC), [("example", 4, [])])
