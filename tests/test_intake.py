"""Test file ingestion into the landing tables and the versioned file archive."""

from datetime import date

import pytest
from starmart.plans.indicators import queries as indicators
from starmart.plans.loans import queries as loans
from starmart.plans.warehouse import queries as warehouse
from starmart.plans.warehouse.intake import FileArchive, land_files
from starmart.session import create_literal_df
from starmart.sources.landing import read_landing
from starmart.streaming.contacts import CampaignIngest
from tests.helpers import assert_rows

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


def add_saved_timestamp(timestamp, bank_csv, loans_csv, indicators_json):
    """Return the three file contents with a Saved field set to `timestamp` in every record."""
    csv_texts = (
        text.replace("\n", f",{timestamp}\n").replace(timestamp, "Saved", 1)
        for text in (bank_csv, loans_csv)
    )
    return *csv_texts, indicators_json.replace(
        '"Indicators"', f'"Saved": "{timestamp}", "Indicators"'
    )


def test_file_with_same_name_is_reingested_only_when_content_changes(spark, tmp_path):
    for text in ("a\n1\n", "a\n1\n", "a\n2\n", "a\n1\n"):
        (tmp_path / "same.csv").write_text(text)
        land_files(spark, "bank", f"{tmp_path}/same.csv", f"{tmp_path}/data")
    files_df = read_landing(spark, f"{tmp_path}/data", "bank_files").select(
        "file_id", "file_text"
    )
    assert_rows(files_df, [(1, "a\n1\n"), (2, "a\n2\n"), (3, "a\n1\n")])


def test_archive_adds_version_for_each_content_change(spark, tmp_path):
    archive = FileArchive(spark, str(tmp_path))
    for day, text in [(FIRST, "é"), (FIRST, "é"), (SECOND, ""), (SECOND, "é")]:
        files = [{"source": "bank", "path": "in.csv", "file_text": text}]
        archive.land(
            create_literal_df(
                spark, files, "source string, path string, file_text string"
            ),
            day,
        )
    versions_df = archive.versions().select(
        "version_no", "landed_on", "byte_count", "is_current"
    )
    assert_rows(
        versions_df, [(1, FIRST, 2, False), (2, SECOND, 0, False), (3, SECOND, 2, True)]
    )
