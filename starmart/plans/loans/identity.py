"""Entity resolution: group school ids that belong to the same institution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim, zeroifnull

from starmart.functions.text import fold_ascii_case
from starmart.operators.components import connected_components
from starmart.operators.joins import join_lookup
from starmart.session import checkpoint

MATCH_KEY = ("name", "zip_code")


def resolve_school_identities(sheet: DataFrame) -> DataFrame:
    """Return each school id with its group id (the smallest id in the group) and group size.

    Ids are linked if they ever shared a zip code and a name, ignoring the name's ASCII case and
    surrounding spaces. Groups are the connected components of these links. Each id is linked only
    to the smallest id with the same match key, so the edge count is linear rather than quadratic.
    """
    normalized_name = fold_ascii_case(trim("school_name")).alias("name")
    candidates = checkpoint(
        sheet.dropna(subset="ope_id")
        .select("ope_id", normalized_name, "zip_code")
        .distinct()
    )
    shared_keys = (
        candidates.filter((col("name") != "") & (trim("zip_code") != ""))
        .groupBy(*MATCH_KEY)
        .agg(F.min("ope_id").alias("anchor"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = join_lookup(candidates, checkpoint(shared_keys), MATCH_KEY).dropna(
        subset="anchor"
    )
    members = connected_components(edges, "ope_id", "anchor").toDF("ope_id", "group_id")

    school_groups = (
        candidates.select("ope_id")
        .distinct()
        .join(members, "ope_id", "left")
        .withColumn("group_id", coalesce("group_id", "ope_id"))
    )
    non_root_counts = members.groupBy("group_id").agg(count("*").alias("others"))
    return join_lookup(school_groups, non_root_counts, ["group_id"]).select(
        "ope_id", "group_id", (zeroifnull("others") + 1).alias("group_size")
    )
