"""Find typical usage patterns by clustering normalised daily load curves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.plans.readings import day, filter_valid_power
from hearthwatt.sources.scratch import Scratch

HOURS = range(24)
SHAPES_PER_TASK = 250_000


def compute_daily_load_shapes(electricity: DataFrame) -> DataFrame:
    """Compute a ``shape`` per complete meter-day: 24 hourly absolute power means summing to 1."""
    shape = F.transform("curve", lambda load: load / F.col("total"))
    return (
        filter_valid_power(electricity, "device_id")
        .groupBy("device_id", day(), F.hour("timestamp").alias("hour"))
        .agg(F.avg(F.abs("power")).alias("load"))
        .groupBy("device_id", "day")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "load")))["load"].alias(
                "curve"
            ),
            F.sum("load").alias("total"),
        )
        .filter((F.size("curve") == len(HOURS)) & (F.col("total") > 0))
        .select("device_id", "day", shape.alias("shape"))
    )


def load_shape_clusters(
    electricity: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster meter-days with k-means and compute each one's distance to its cluster centroid.

    Shapes capture the timing of consumption rather than its magnitude, so a small and a large
    fridge share a cluster. Results are deterministic for a given ``seed``.
    """
    shapes, count = Scratch(electricity.sparkSession, "shapes").save(
        compute_daily_load_shapes(electricity)
    )
    if count:
        # K-means initialisation samples by row position, so partitioning and order must be fixed
        # for reproducibility. Casting to float drops the digits that vary with summation order.
        features = array_to_vector(F.col("shape").cast("array<float>"))
        vectors = shapes.withColumn("features", features)
        repartitioned = vectors.repartition(
            1 + count // SHAPES_PER_TASK, "device_id", "day"
        )
        # The default solver fails when there are fewer distinct shapes than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=60, solver="row", predictionCol="cluster"
        )
        model = k_means.fit(repartitioned.sortWithinPartitions("device_id", "day"))
        clustered = model.transform(vectors)
    else:
        clustered = shapes.withColumn("cluster", F.lit(0))

    mean_shape = F.array(*(F.avg(F.col("shape")[hour]) for hour in HOURS))
    centroids = clustered.groupBy("cluster").agg(mean_shape.alias("mean"))
    distance = F.sqrt(
        sum((F.col("shape")[hour] - F.col("mean")[hour]) ** 2 for hour in HOURS)
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "device_id", "day", "cluster", distance.alias("distance")
    )
