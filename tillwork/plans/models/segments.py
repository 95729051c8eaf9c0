"""Segment orders by visit type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, line_gross, safe_divide
from tillwork.plans.orders.pricing import with_price
from tillwork.sources.database import Source, open_database
from tillwork.sources.scratch import materialize

# A feature with a standard deviation below this is constant up to rounding error and cannot distinguish orders.
_EPSILON = 1e-12


def segment_orders(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster dated orders with a positive gross into visit segments by size, price level and time of day.

    Uses k-means on three standardised features: log portions, log price per portion and order hour.
    """
    db = open_database(spark, source)
    orders = materialize(
        with_price(db, db.lines.filter(F.col("qty") > 0))
        .groupBy("order_id")
        .agg(
            F.sum("qty").alias("portions"),
            F.sum(line_gross()).cast(GROSS_TYPE).alias("gross"),
        )
        .filter(F.col("gross") > 0)
        .join(db.orders.filter(F.col("order_date").isNotNull()), "order_id")
        .select(
            "order_id", "portions", "gross", F.hour("order_date").alias("order_hour")
        )
    )
    features = [
        F.log("portions"),
        F.log(safe_divide("gross", "portions")),
        F.col("order_hour"),
    ]
    means, stddevs = orders.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    standardised = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if (stddev or 0) > _EPSILON
    ]
    if not standardised:
        return orders.withColumn("segment", F.lit(0))

    dataset = orders.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(dataset)
    return model.transform(dataset).drop("features")
