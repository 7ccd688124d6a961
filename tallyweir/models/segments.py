"""Behavioural segmentation of addresses, such as hubs, collectors and occasional users."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import explode_transfer_directions
from tallyweir.functions import COIN, sum_if
from tallyweir.storage.scratch import save


def address_segments(transfers: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster addresses with k-means on log-scaled transfer counts and amounts."""
    is_sent = F.col("is_sent")
    totals = (
        explode_transfer_directions(transfers)
        .groupBy("address")
        .agg(
            F.count_if(is_sent).alias("sent_count"),
            F.count_if(~is_sent).alias("received_count"),
            sum_if(is_sent, "value").alias("sent_value"),
            sum_if(~is_sent, "value").alias("received_value"),
        )
    )
    features = F.array(
        F.log1p("sent_count"),
        F.log1p("received_count"),
        F.log1p(F.col("sent_value").cast("double") / COIN),
        F.log1p(F.col("received_value").cast("double") / COIN),
    )
    addresses = save(totals.withColumn("features", array_to_vector(features)))
    if not addresses.count:
        return addresses.rows.select(*totals.columns, F.lit(0).alias("segment"))
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
    )
    return k_means.fit(addresses.rows).transform(addresses.rows).drop("features")
