"""Banking star schema: client dimension, campaign fact table and marketing report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.constraints import count_cast_failures
from starmart.operators.conversion import conversion_metrics
from starmart.operators.joins import join_null_safe, join_lookup
from starmart.operators.ordering import add_row_number
from starmart.operators.reshape import build_dimension
from starmart.operators.tables import conform_to_spec
from starmart.plans.banking.cleaning import (
    CLEAN_COLUMNS,
    clean_contacts,
    is_unparseable,
)
from starmart.plans.build import Build, Share, unshared
from starmart.plans.schema import (
    CAMPAIGN_COLUMNS,
    DIM_BANKING_CLIENT,
    FACT_BANKING_CAMPAIGN,
    PROFILE_COLUMNS,
    REPORT_MARKETING_METRICS,
    SEGMENT_COLUMNS,
)
from starmart.session import checkpoint
from starmart.sources.landing import iter_pending_drops
from starmart.sources.store import StoredTable

CONVERTED_COLUMNS = {
    DIM_BANKING_CLIENT: ("age", "default"),
    FACT_BANKING_CAMPAIGN: ("balance", "duration", "campaign", "previous", "pdays"),
}

# Maps each reserved fact column to its cleaned source column.
RESERVED_SOURCES = {
    "duration_seconds": "duration",
    "campaign_contacts": "campaign",
    "pdays_since_last_contact": "pdays",
    "previous_contacts": "previous",
    "target_subscribed": "subscribed",
    "contact_method": "contact",
    "poutcome_result": "poutcome",
}


def get_client_profiles(cleaned: DataFrame) -> DataFrame:
    """Return distinct profiles. The source has no client ID, so they do not identify people."""
    return build_dimension(cleaned, PROFILE_COLUMNS)


def build_marketing_report(cleaned: DataFrame) -> DataFrame:
    """Aggregate contacts, subscriptions and conversion rate by job and marital status."""
    return conversion_metrics(cleaned, SEGMENT_COLUMNS)


def build_banking(raw: DataFrame, share: Share = unshared) -> Build:
    """Build the client dimension, campaign fact table and marketing report from raw contacts."""
    cast_columns = [
        (spec.name, name) for spec, names in CONVERTED_COLUMNS.items() for name in names
    ]
    error_flags = {
        f"{name}_unreadable": is_unparseable(name) for _, name in cast_columns
    }
    cleaned = share(
        clean_contacts(raw, error_flags).select(*CLEAN_COLUMNS, *error_flags)
    )
    tables = {
        DIM_BANKING_CLIENT: share(get_client_profiles(cleaned)),
        FACT_BANKING_CAMPAIGN: cleaned.select(*CAMPAIGN_COLUMNS),
        REPORT_MARKETING_METRICS: share(build_marketing_report(cleaned)),
    }
    return Build(
        tables,
        count_cast_failures(cleaned, dict(zip(cast_columns, map(col, error_flags)))),
    )


def link_clients(cleaned: DataFrame, clients: DataFrame) -> DataFrame:
    """Look up each contact's `client_skey` and populate the other reserved fact columns.

    Values that overflow a reserved column's narrower type become null in that column.
    """
    reserved_columns = {
        name: col(source).try_cast(FACT_BANKING_CAMPAIGN.field(name).dtype)
        for name, source in RESERVED_SOURCES.items()
    }
    return join_lookup(cleaned, clients, PROFILE_COLUMNS).withColumns(reserved_columns)


class IncrementalStarSchema:
    """Incrementally loaded client dimension and campaign fact table with stable surrogate keys."""

    def __init__(self, spark: SparkSession, root: str):
        fact_schema = f"row_id bigint, drop_date date, {FACT_BANKING_CAMPAIGN.schema}"
        self.clients = StoredTable(
            spark, f"{root}/dim_banking_client", DIM_BANKING_CLIENT.schema
        )
        self.contacts = StoredTable(spark, f"{root}/fact_banking_campaign", fact_schema)

    def catch_up(self, raw: DataFrame) -> None:
        """Load the batches in `raw` that are not yet in the fact table, in date order.

        Both writes for a batch are idempotent, so an interrupted job can safely be rerun.
        """
        for drop_date, (profiles, contacts) in iter_pending_drops(
            raw, self.contacts, _prepare_batch
        ):
            self.add_profiles(profiles, drop_date)
            self.add_contacts(contacts, drop_date)

    def add_profiles(self, profiles: DataFrame, drop_date: date) -> None:
        """Append new profiles with the next surrogate keys. `profiles` must be deduplicated."""
        new_profiles = join_null_safe(
            profiles, self.clients.read(), PROFILE_COLUMNS, "left_anti"
        )
        keyed = add_row_number(
            new_profiles, "client_skey", PROFILE_COLUMNS, self.clients.row_count() + 1
        )
        self.clients.append(
            conform_to_spec(keyed, DIM_BANKING_CLIENT), drop_date.isoformat()
        )

    def add_contacts(self, contacts: DataFrame, drop_date: date) -> None:
        """Append a batch of cleaned `contacts`, assigning surrogate keys in `arrival_no` order."""
        surrogate_key = col("arrival_no") + self.contacts.row_count()
        linked = link_clients(
            contacts.withColumn("campaign_skey", surrogate_key), self.clients.read()
        )
        fact_rows = conform_to_spec(
            linked, FACT_BANKING_CAMPAIGN, keep=["row_id", "drop_date"]
        )
        self.contacts.append(fact_rows, drop_date.isoformat())


def _prepare_batch(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a batch's distinct profiles and its cleaned contacts numbered in arrival order."""
    cleaned = clean_contacts(raw).select("row_id", "drop_date", *CLEAN_COLUMNS)
    contacts = add_row_number(cleaned, "arrival_no", ["row_id"])
    return checkpoint(get_client_profiles(contacts)), contacts
