"""Behavioural segmentation with k-means on age, balance, call duration and attempt count.

K-means scans its input once per iteration, so contacts are pre-aggregated into a fine grid and the
model is fitted on one weighted point per cell. The cell count plateaus as the data grows. Every
contact contributes to the centroids and is then assigned to a cluster using its own features.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from starmart.functions.numbers import signed_log
from starmart.operators.conversion import conversion_columns, conversion_counts
from starmart.parallel import map_concurrently
from starmart.session import checkpoint
from starmart.sources.store import store

LONG_TAILED_FEATURES = ("balance", "duration", "campaign")
FEATURES = ("age", *LONG_TAILED_FEATURES)
CENTROID_COLUMNS = tuple(f"{name}_centre" for name in FEATURES)

# Grid cell width in standard deviations. A cluster spans about ten cells.
CELL_WIDTH = 0.25
# A single initialisation can converge to a poor local optimum, so keep the lowest-cost fit.
NUM_INITS = 3


def cluster_contacts(
    cleaned_df: DataFrame, target: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each contact's cluster and squared distance to its centroid.

    Contacts with any null feature are excluded. Writes each cluster's standardised centroid, size
    and conversion metrics to `<target>/clusters`.
    """
    points_df = _standardise_features(cleaned_df)
    assigned_df = points_df.withColumn(
        "cluster_id", _nearest_centroid(_fit_centroids(points_df, num_clusters, seed))
    )
    means = (
        avg(name).alias(centroid_name)
        for name, centroid_name in zip(FEATURES, CENTROID_COLUMNS)
    )
    summary_df = (
        assigned_df.groupBy("cluster_id")
        .agg(*means, *conversion_counts())
        .select("cluster_id", *CENTROID_COLUMNS, *conversion_columns())
    )
    # Small enough to broadcast: one numeric row per cluster.
    centroids_df = broadcast(store(summary_df, f"{target}/clusters"))
    distance = _squared_distance(map(col, CENTROID_COLUMNS)).alias("squared_distance")
    return assigned_df.join(centroids_df, "cluster_id", "left").select(
        "row_id", "cluster_id", distance
    )


def _standardise_features(cleaned_df: DataFrame) -> DataFrame:
    """Log-transform long-tailed features, then z-score all features. Constant features become 0."""
    log_features = {name: signed_log(col(name)) for name in LONG_TAILED_FEATURES}
    points_df = checkpoint(
        cleaned_df.select("row_id", "subscribed", *FEATURES).withColumns(log_features)
    )
    points_df = points_df.dropna(subset=list(FEATURES))
    moments = points_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return points_df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )


def _fit_centroids(
    points_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    cell_keys = [floor(col(name) / CELL_WIDTH) for name in FEATURES]
    mean_vector = array_to_vector(array(*map(avg, FEATURES)))
    cells_df = points_df.groupBy(*cell_keys).agg(
        mean_vector.alias("features"), count("*").alias("contacts")
    )
    cells_df = checkpoint(cells_df.select("features", "contacts"))
    if len(cells_df.take(2)) < 2:
        return [[0.0] * len(FEATURES)]

    def fit_model(seed_offset: int) -> KMeansModel:
        # The block solver fails if there are fewer points than clusters.
        kmeans = KMeans(
            k=num_clusters, maxIter=30, tol=0.02, weightCol="contacts", solver="row"
        )
        return kmeans.setSeed(seed + seed_offset).fit(cells_df)

    models = map_concurrently(points_df.sparkSession, fit_model, range(NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = array(*map(_squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distance(centre: Iterable[Column | float]) -> Column:
    offsets = (col(name) - value for name, value in zip(FEATURES, centre))
    return sum(offset * offset for offset in offsets)
