"""Tests for readers, writers and stored tables. All malformed input files are synthetic."""

import csv
import io
import random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit

from starmart.plans.banking.archive import scan_contacts
from starmart.session import (
    frees_scratch,
    create_literal_df,
    materialize,
    make_scratch_path,
    get_shared_dir,
)
from starmart.sources import csv_files
from starmart.sources.paths import exists, list_folder
from starmart.sources.store import KeyedTable, PartitionedTable, StoredTable
from tests.helpers import assert_rows, get_physical_plan

HEADER = ["Id", "a.b", 'c "d"']


def make_edge_case_records(seed):
    rng = random.Random(seed)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\\\\",
        "#",
        "'",
        "é",
        "NA",
        "\t",
    ]
    return [
        [
            f"00{n}",
            *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2)),
        ]
        for n in range(400)
    ]


def to_csv_text(records, ending):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=ending).writerows([HEADER, *records])
    return "\ufeff" + buffer.getvalue()


def with_nulls(records):
    return [
        [None if field in ("", "NA", "#NA") else field for field in record]
        for record in records
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_scan_csv_preserves_fields_and_normalizes_line_endings(spark, tmp_path, ending):
    records = make_edge_case_records(1)
    (tmp_path / "one.csv").write_bytes(
        to_csv_text([*records, [], ["short"]], ending).encode()
    )
    df = csv_files.scan_csv(spark, str(tmp_path))
    assert df.columns == HEADER
    expected = [[field.replace(ending, "\n") for field in record] for record in records]
    assert_rows(df, [*with_nulls(expected), ["short", None, None]])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_archived_csv_preserves_every_character(spark, ending):
    records = [*make_edge_case_records(2), ["long", 'x"' * 200_000, "y" * 500_000]]
    files_df = create_literal_df(
        spark, [{"file_text": to_csv_text(records, ending)}], "file_text string"
    )
    assert (
        files_df.select(csv_files.parse_header(col("file_text"))).first()[0] == HEADER
    )
    indexes = {name: lit(index) for index, name in enumerate("abc")}
    fields_df = csv_files.extract_fields(
        csv_files.explode_records(files_df, []), indexes
    )
    assert_rows(fields_df.drop("cells"), with_nulls(records))


def test_csv_round_trip_preserves_records(spark, tmp_path):
    records = with_nulls(make_edge_case_records(3))
    schema = "a string, b string, c string"
    df = create_literal_df(
        spark, (dict(zip("abc", record)) for record in records), schema
    )
    csv_files.write_csv(df, f"{tmp_path}/out")
    assert_rows(csv_files.scan_csv(spark, f"{tmp_path}/out"), records)


@pytest.mark.parametrize("multiline", [True, False])
def test_scan_csv_parses_quoted_header_after_bom(spark, tmp_path, multiline):
    (tmp_path / "one.csv").write_text('\ufeff"a";"b"\n"1";"NULL"\n')
    (tmp_path / "two.csv").write_text("a;b\n2;x\n")
    df = csv_files.scan_csv(spark, str(tmp_path), sep=";", multiline=multiline)
    assert df.columns == ["a", "b"]
    assert_rows(df, [("1", None), ("2", "x")])


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "record", ["2,unquoted,1,200", "2,1,200,", '"a,b",1,,', "2,,,,"]
)
def test_scan_csv_rejects_record_with_extra_fields(spark, tmp_path, multiline, record):
    (tmp_path / "one.csv").write_text(f"id,name,amount\n1,short\n\n{record}\n")
    with pytest.raises(Exception, match="more cells than its header.*one.csv"):
        csv_files.scan_csv(spark, str(tmp_path), multiline=multiline).select(
            "id"
        ).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_scan_csv_reads_unnamed_columns(spark, tmp_path, multiline):
    (tmp_path / "one.csv").write_bytes(b',a,b,\r\n0,1,2,\r\n\r\n"x,y,z,w",5" pipe\r\n')
    df = csv_files.scan_csv(spark, str(tmp_path), multiline=multiline)
    assert df.columns == ["Unnamed: 0", "a", "b", "Unnamed: 3"]
    assert_rows(df, [("0", "1", "2", None), ("x,y,z,w", '5" pipe', None, None)])


@pytest.mark.parametrize(
    "last_cell, is_split", [('"x, ""y"""', True), ('"x\ny"', False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, last_cell, is_split
):
    lines = [f"{row_id},{'z' * 100}" for row_id in range(20_000)]
    (tmp_path / "large.csv").write_text(
        "\n".join(["a,b", *lines, f"20000,{last_cell}"])
    )
    df = csv_files.scan_csv(spark, str(tmp_path))
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows(
        df.agg(count("*"), F.sum(col("a").cast("int"))), [(20_001, 200_010_000)]
    )


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.scan_csv(spark, str(tmp_path)).collect()


def test_append_lists_only_first_and_latest_loads(spark, tmp_path, monkeypatch):
    for number in range(1, 10_001):
        generation_dir = (
            tmp_path / f"generation-{number // 100:08d}" if number >= 100 else tmp_path
        )
        (generation_dir / f"{number:08d}_added_batch-{number}_0").mkdir(parents=True)
    listed_paths = []

    def list_folder_spy(*args):
        paths = list_folder(*args)
        listed_paths.extend(paths)
        return paths

    monkeypatch.setattr("starmart.sources.store.list_folder", list_folder_spy)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "next")
    assert len(listed_paths) < 500
    assert (
        table.has("next")
        and not table.has("other")
        and table.next_load_number() == 10_002
    )


def test_loads_are_found_across_generations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "LOADS_PER_GENERATION", 2)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "a")
    table.replace(spark.range(1, 2), "b")
    for start, label in enumerate("cdacb", 2):
        table.append(spark.range(start, start + 1), label)
    assert [load.label for load in table.loads()] == list("abcd")
    assert_rows(table.read(), [(1,), (2,), (3,)])


def test_operator_cleans_up_only_its_own_scratch_tables(spark):
    input_df = materialize(spark.range(3))
    scratch_dfs = []

    @frees_scratch
    def duplicate_rows(df):
        scratch_dfs.append(materialize(df.union(df)))
        return scratch_dfs[0]

    assert duplicate_rows(input_df).count() == 6 and input_df.count() == 3
    assert not any(exists(spark, path) for path in scratch_dfs[0].inputFiles())


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert_rows(table.read(), [])
    table.replace(spark.range(2))
    failing_df = spark.range(99).filter(assert_true(col("id") < 98).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 5).alias("id")))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.read(), [(5,), (6,)])


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label, start in [("a", 0), ("b", 1), ("a", 2)]:
        table.append(spark.range(start, start + 1), label)
    assert_rows(table.read(), [(0,), (1,)])
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path):
    rng, schema, expected = random.Random(4), "k int, version int", {}
    table = KeyedTable(spark, str(tmp_path), ["k"], ["version"], schema)
    for version in rng.sample(range(7), 7):
        keys = rng.sample([None, *range(8)], 4)
        updates_df = create_literal_df(
            spark, ({"k": k, "version": version} for k in keys), schema
        )
        table.upsert(updates_df, f"v{version}")
        expected |= {k: max(version, expected.get(k, -1)) for k in keys}
        assert_rows(table.read(), expected.items())
    assert len(table.live_loads()) < len(table.loads()) == 7


def test_compaction_sorts_once_and_only_after_shuffle(spark, tmp_path):
    def make_versioned_counts(num_rows, version):
        counts_df = spark.range(num_rows).groupBy((col("id") % 2).alias("k")).count()
        return counts_df.withColumn("version", lit(version))

    table = KeyedTable(spark, str(tmp_path), ["k"], ["version"])
    table.MAX_PENDING_LOADS = 0
    table.upsert(make_versioned_counts(6, 1), "v1")
    with patch.object(table, "_write", wraps=table._write) as write_spy:
        table.upsert(make_versioned_counts(1, 2), "v2")
    assert_rows(table.read(), [(0, 1, 2), (1, 3, 1)])
    after_shuffle, _, before_shuffle = get_physical_plan(
        write_spy.call_args.args[0]
    ).partition("Exchange")
    assert (before_shuffle.count("Sort ["), after_shuffle.count("Sort [")) == (0, 1)


def test_replace_partitions_overwrites_only_incoming_partitions(spark, tmp_path):
    schema = "year string, n int"
    table = PartitionedTable(spark, str(tmp_path), "year", schema)
    edge_case_years = ["2007/08", "", "a{b,c}*", "X", "2007–08", "y" * 300]
    for n, years in enumerate([[*edge_case_years, "x"], ["x", "new", None]]):
        table.replace_partitions(
            create_literal_df(spark, ({"year": y, "n": n} for y in years), schema)
        )
    unchanged_rows = [(year, 0) for year in edge_case_years]
    assert_rows(table.read(), [*unchanged_rows, ("x", 1), ("new", 1), (None, 1)])


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (make_scratch_path(spark, "example") for _ in range(2))
    assert first != second and first.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
