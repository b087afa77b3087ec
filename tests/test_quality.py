"""Test data quality jobs on small synthetic datasets with easily verified results."""

import json
from starmart.plans import schema
from starmart.plans.banking import queries as banking
from starmart.plans.warehouse import queries as warehouse
from tests import odd_tables
from tests.helpers import assert_rows
from tests.odd_tables import make_contact, make_country_record


def test_spelling_variants_map_to_most_frequent_spelling_per_column(spark, tmp_path):
    jobs = ["caf\xe9"] * 3 + [
        "cafe\u0301",
        "CAFE",
        "CAFE",
        "\xa0caf\xe9 ",
        "cafes",
        "ca fe",
        None,
    ]
    jobs += ["Single", "b", "B", "", " "]
    rows = [make_contact(n, job=job) for n, job in enumerate(jobs)]
    data_dir = odd_tables.write(tmp_path, {"bank_contacts": rows})
    assert_rows(
        banking.bank_spelling_variants(spark, data_dir),
        [
            ("job", "cafe\u0301", 1, "caf\xe9", 3),
            ("job", "CAFE", 2, "caf\xe9", 3),
            ("job", "\xa0caf\xe9 ", 1, "caf\xe9", 3),
            ("job", "b", 1, "B", 1),
            ("job", " ", 1, "", 1),
        ],
    )


def test_empty_table_has_no_spelling_variants(spark, empty_dir):
    assert_rows(banking.bank_spelling_variants(spark, empty_dir), [])


def test_conflict_resolution_ranks_names_by_validity_frequency_then_recency(
    spark, tmp_path
):
    names_by_code = {
        "AAA": [None, None, "a" * 101, "a" * 101, "Loadable"],
        "BBB": ["Common", "Common", "Rare"],
        "CCC": ["Older", "Latest"],
        "DDD": ["Undisputed"],
    }
    candidates = [
        (code, name) for code in names_by_code for name in names_by_code[code]
    ]
    records = [
        make_country_record(n, {2000: 1}, country_code=code, country_name=name)
        for n, (code, name) in enumerate(candidates)
    ]
    data_dir = odd_tables.write(tmp_path, {"country_records": records})
    resolutions = warehouse.dimension_conflict_resolution(spark, data_dir).collect()
    resolved_names = {
        row.key_text: json.loads(row.chosen)["country_name"] for row in resolutions
    }
    assert resolved_names == {"AAA": "Loadable", "BBB": "Common", "CCC": "Latest"}
