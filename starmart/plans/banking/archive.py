"""Parse archived bank files, whose headers differ in case, order and content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    transform,
    when,
)

from starmart.functions.text import map_values, normalized_header, sanitized_header
from starmart.operators.ordering import add_row_number
from starmart.operators.tables import conform_to_spec
from starmart.plans.banking.cleaning import (
    HEADER_OF,
    SOURCE_FIELDS,
    clean_contacts,
    get_source_field,
)
from starmart.plans.schema import CAMPAIGN_COLUMNS, FACT_BANKING_CAMPAIGN
from starmart.sources.csv_files import (
    find_column_indexes,
    parse_header,
    extract_fields,
    explode_records,
)

# How the load handles each source column.
HEADER_DISPOSITIONS = dict.fromkeys(HEADER_OF.values(), "loaded") | {
    "housing": "dropped",
    "loan": "dropped",
    "day": "date_part",
    "month": "date_part",
    "y": "renamed",
}


def clean_header(file_text: Column) -> Column:
    """Parse a bank file's header and normalize the names to match the cleaning rules."""
    return transform(parse_header(file_text), normalized_header)


def scan_contacts(files: DataFrame) -> DataFrame:
    """Return one row per record with `file_id` and the 17 source fields, named by CSV header."""
    return _explode_records(files).select(
        "file_id", *(col(field).alias(header) for field, header in HEADER_OF.items())
    )


def conform_to_fact(files: DataFrame) -> DataFrame:
    """Conform archived records to the campaign fact schema, with `file_id` as the first column.

    Surrogate keys are assigned in read order. Declared defaults apply to columns missing from a
    file's header, but not to empty values.
    """

    def value_or_default(column: str) -> Column:
        in_header = col("indexes")[SOURCE_FIELDS.index(get_source_field(column))] >= 0
        default = FACT_BANKING_CAMPAIGN.field(column).default_value()
        return when(in_header, col(column)).otherwise(default)

    columns_with_defaults = {
        name: value_or_default(name)
        for name in CAMPAIGN_COLUMNS
        if name != "contact_date"
    }
    contacts = (
        clean_contacts(_explode_records(files))
        .withColumns(columns_with_defaults)
        .select("file_id", *CAMPAIGN_COLUMNS)
    )
    return conform_to_spec(
        add_row_number(contacts, "campaign_skey"),
        FACT_BANKING_CAMPAIGN,
        keep=["file_id"],
    )


def build_header_inventory(files: DataFrame) -> DataFrame:
    """List each distinct header name with its normalized name, sink name and load disposition."""
    names = array_distinct(parse_header(col("file_text")))
    raw_name = col("raw_name")
    usage = (
        files.select("file_id", explode(names).alias("raw_name"))
        .filter(raw_name != "")
        .groupBy("raw_name")
        .agg(count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
    )
    clean_name = normalized_header(raw_name)
    return usage.select(
        "raw_name",
        clean_name.alias("clean_name"),
        sanitized_header(raw_name).alias("sink_name"),
        coalesce(map_values(clean_name, HEADER_DISPOSITIONS), lit("extra")).alias(
            "fate"
        ),
        "file_count",
        "first_file_id",
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode files into raw contacts. `indexes` holds each source field's position, -1 if missing.

    Headers are resolved once per file, before the file is exploded into its records.
    """
    header_df = files.withColumn("header", clean_header(col("file_text")))
    resolved_df = header_df.withColumn(
        "indexes", find_column_indexes(col("header"), HEADER_OF.values())
    )
    indexes = {
        field: get("indexes", position) for position, field in enumerate(SOURCE_FIELDS)
    }
    return extract_fields(
        explode_records(resolved_df, ["file_id", "indexes"]), indexes
    ).drop("cells")
