"""Buyer segmentation using k-means on purchase count, item count and total spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    struct,
)

from chaintill.models.training import training_rows

NUM_SEGMENTS = 4
_WEI_PER_MILLI_ETH = 1e15


def _log_features() -> list[Column]:
    """Log-transform the features, since all three span several orders of magnitude."""
    spend_milli_eth = col("total_spent_wei").cast("double") / _WEI_PER_MILLI_ETH
    features = [col("purchase_count"), col("total_items"), spend_milli_eth]
    return [log1p(greatest(feature, lit(0))) for feature in features]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_log_features(), means, stddevs)
    ]


def fit(activity: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means on the buyer activity report.

    Return one row per `segment` with its `centre` and the scaling parameters. Segments are
    numbered from lowest to highest buyer activity.
    """
    num_buyers, means, stddevs = activity.agg(
        count("*"),
        array(*[F.round(avg(feature), 9) for feature in _log_features()]),
        array(*[F.round(stddev_pop(feature), 9) for feature in _log_features()]),
    ).first()
    centroids = [[0.0] * len(means)]
    if any(stddevs):
        feature_vector = array_to_vector(
            array(*_standardize_features(means, stddevs))
        ).alias("features")
        with training_rows(
            activity.select("buyer_address", feature_vector), num_buyers
        ) as training_data:
            model = KMeans(k=num_segments, seed=1, tol=0.02).fit(training_data)
        centroids = sorted(
            (centroid.round(9).tolist() for centroid in model.clusterCenters()), key=sum
        )
    return activity.sparkSession.range(1).select(
        posexplode(lit(centroids)).alias("segment", "centre"),
        lit(means).cast("array<double>").alias("means"),
        lit(stddevs).cast("array<double>").alias("deviations"),
    )


def assign_segments(activity: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each buyer to the `segment` with the nearest centroid."""
    segments = model.collect()
    features = _standardize_features(segments[0].means, segments[0].deviations)
    distances = [
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, row.centre)
            ).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in segments
    ]
    return activity.withColumn("segment", array_min(array(*distances))["segment"])
