"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_distinct,
    lit,
    log1p,
)

from cartlake.functions.columns import count_equal
from cartlake.operators.users import filter_user_events
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.session import checkpointed, run_concurrently

_ROW_COUNTS = {
    "order_rows": ORDERS_TOPIC,
    "payment_rows": PAYMENTS_TOPIC,
    "user_rows": USERS_TOPIC,
}
_FEATURE_COLUMNS = (*_ROW_COUNTS, "active_days")


def user_segments(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster users by event counts per topic and active days. Segment 0 is the least active.

    Counts are log-scaled. K-means runs on the distinct feature vectors, weighted by user count,
    which gives the same centroids from far fewer rows. The lowest-cost model from ``num_runs``
    differently seeded runs is used.
    """
    users = checkpointed(
        filter_user_events(events)
        .groupBy("user_id")
        .agg(
            *[
                count_equal("topic", topic).alias(name)
                for name, topic in _ROW_COUNTS.items()
            ],
            count_distinct("date").alias("active_days"),
        )
    )
    features = array_to_vector(array(*[log1p(name) for name in _FEATURE_COLUMNS]))
    points = checkpointed(
        users.groupBy(*_FEATURE_COLUMNS).count().withColumn("features", features)
    )
    if points.count() < 2:
        return users.withColumn("segment", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, weightCol="count", seed=seed).fit(points)

    models = run_concurrently(events.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = [
        sum(
            F.pow(log1p(name) - float(coord), 2)
            for name, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in sorted(best_model.clusterCenters(), key=sum)
    ]
    nearest_cluster = (
        array_position(array(*distances), array_min(array(*distances))) - 1
    )
    return users.withColumn("segment", nearest_cluster.cast("int"))
