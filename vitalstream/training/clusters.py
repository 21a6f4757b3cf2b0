"""Cluster devices by their mean vitals."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from vitalstream.frames import create_local_df
from vitalstream.plans.detector import read_scorable_log
from vitalstream.schema import CHOLESTEROL, MAX_HR, OLDPEAK, RESTING_BP
from vitalstream.storage.staging import create_scratch_folder, stage
from vitalstream.training.scaling import Scaling

NUM_CLUSTERS = 5
MEAN_FEATURES = {
    "mean_bp": RESTING_BP,
    "mean_cholesterol": CHOLESTEROL,
    "mean_hr": MAX_HR,
    "mean_oldpeak": OLDPEAK,
}

# Centroids are standardised; multiply by stddev and add mean to recover the original units.
CENTROID_SCHEMA = (
    "cluster_no INT, vital STRING, centre DOUBLE, mean DOUBLE, stddev DOUBLE"
)


def cluster_devices(
    scorable: DataFrame, path: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on the devices' standardised mean vitals, and save the centroids and scaling."""
    means = (avg(field.column).alias(name) for name, field in MEAN_FEATURES.items())
    devices = stage(scorable.groupBy("device_id").agg(*means))
    if devices.isEmpty():
        return devices.withColumn("cluster_no", lit(0))

    scaling = Scaling.from_row(
        devices.agg(Scaling.aggregate(list(MEAN_FEATURES))).first()
    )
    points = devices.withColumn(
        "features", array_to_vector(scaling.standardise(list(MEAN_FEATURES)))
    )
    model = KMeans(
        k=num_clusters, predictionCol="cluster_no", maxIter=30, tol=0.0, seed=0
    ).fit(points)
    centroid_rows = (
        (cluster_no, *values)
        for cluster_no, centroid in enumerate(model.clusterCenters())
        for values in zip(MEAN_FEATURES, centroid, scaling.mean, scaling.stddev)
    )
    create_local_df(devices.sparkSession, centroid_rows, CENTROID_SCHEMA).write.parquet(
        path
    )
    return model.transform(points).drop("features")


def device_vitals_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each device in the log with its mean vitals and cluster number (0 to 4)."""
    path = f"{output or create_scratch_folder(spark)}/cluster_centres"
    return cluster_devices(read_scorable_log(spark, data_dir), path)
