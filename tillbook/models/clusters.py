"""Customer clustering on recency, frequency and monetary value (RFM).

Runs k-means initialised from the centroids of the rule-based segments, which MLlib's DataFrame API does not support.
This initialisation makes the clusters reproducible and at least as compact as the segments. Each iteration is a
single aggregation over the customers that returns one row per cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

FEATURE_SOURCE_COLUMNS = {
    "z_recency": "recency_days",
    "z_frequency": "frequency_90d",
    "z_monetary": "monetary_90d",
}
NUM_CLUSTERS = 4
# Stop iterating once at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 200
# Squared distances below this are floating-point error from computing a mean.
SQUARED_DISTANCE_EPSILON = 1e-24

Centroids = list[list[float]]


def cluster_customers_by_rfm(rfm: DataFrame) -> DataFrame:
    """Return standardised features, cluster and distance to the cluster mean for each identified customer.

    ``rfm`` must cover a single date. Clusters are numbered from 1 by ascending spend. Fewer than four are returned
    only if there are too few distinct points.
    """
    points = _standardise_features(rfm.filter(F.col("user_id").isNotNull()))
    centroids, means = _fit_kmeans(points)
    if not means:
        return points.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})
    spend_order = sorted(range(len(means)), key=lambda idx: means[idx][-1])
    labels = [spend_order.index(idx) + 1 for idx in range(len(means))]
    return points.withColumn("group", _nearest_centroid(centroids)).select(
        *points.columns,
        F.get(F.lit(labels), "group").alias("cluster"),
        F.sqrt(F.get(_squared_distances(means), "group")).alias("distance"),
    )


def _standardise_features(customers: DataFrame) -> DataFrame:
    log_cols = (
        F.log1p(F.greatest(source, F.lit(0))).alias(name)
        for name, source in FEATURE_SOURCE_COLUMNS.items()
    )
    log_features = materialize(customers.select("user_id", "segment", *log_cols))
    moments = log_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_SOURCE_COLUMNS)
    ).first()
    return log_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_SOURCE_COLUMNS, moments)
        }
    )


def _fit_kmeans(points: DataFrame) -> tuple[Centroids, Centroids]:
    """Run k-means to convergence and return the centroids used for assignment and the resulting cluster means."""
    mean = F.array(*(F.avg(name) for name in FEATURE_SOURCE_COLUMNS)).alias("mean")
    centroids = [
        row.mean for row in sorted(points.groupBy("segment").agg(mean).collect())
    ]
    if not centroids:
        return [], []
    # When ``previous`` is set, ``centroids`` are exactly the means of the clusters it defines.
    previous = None
    for _ in range(MAX_ITERATIONS):
        assigned = points.withColumns(
            {
                "group": _nearest_centroid(centroids),
                "before": _nearest_centroid(previous or centroids),
            }
        )
        reassigned_count = F.count_if(F.col("group") != F.col("before")).alias("moved")
        stats = sorted(
            assigned.groupBy("group")
            .agg(mean, F.count("*").alias("size"), reassigned_count)
            .collect()
        )
        if previous and sum(row.moved for row in stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            return previous, centroids
        previous, centroids = [centroids[row.group] for row in stats], [
            row.mean for row in stats
        ]
        if len(centroids) < NUM_CLUSTERS:
            distance, *farthest_point = points.agg(
                F.max(
                    F.struct(
                        F.array_min(_squared_distances(centroids)),
                        *FEATURE_SOURCE_COLUMNS,
                    )
                )
            ).first()[0]
            if distance > SQUARED_DISTANCE_EPSILON:
                previous, centroids = None, [*centroids, farthest_point]
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} steps")


def _squared_distances(centroids: Centroids) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(FEATURE_SOURCE_COLUMNS, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
