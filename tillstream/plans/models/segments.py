"""Account segmentation by usage pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import ratio
from tillstream.operators.frames import filter_not_null
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import Snapshot

# Features with a standard deviation at or below this are constant up to floating-point error and are dropped.
_ZERO_SPREAD_TOLERANCE = 1e-12


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on booking count, mean amount, and cash and card usage."""

    def operation_share(operation: str) -> Column:
        return ratio(F.count_if(F.col("operation") == operation), F.count("*"))

    usage = (
        filter_not_null(BankDataset(spark, data_dir).history, "account_id")
        .filter(F.col("amount") > 0)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("booking_count"),
            ratio(F.sum("amount"), F.count("*")).alias("mean_amount"),
            operation_share("withdrawal").alias("cash_share"),
            operation_share("card_payment").alias("card_share"),
        )
    )
    features = [
        F.log("booking_count"),
        F.log("mean_amount"),
        F.col("cash_share"),
        F.col("card_share"),
    ]
    accounts = Snapshot(
        usage,
        "usage",
        means=F.array(*[F.avg(feature) for feature in features]),
        spreads=F.array(*[F.stddev_pop(feature) for feature in features]),
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(
            features, accounts.figures["means"], accounts.figures["spreads"]
        )
        if stddev and stddev > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return accounts.rows.withColumn("segment", F.lit(0))
    account_vectors = accounts.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
    ).fit(account_vectors)
    return model.transform(account_vectors).drop("features")
