"""Account segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import fraction
from tallymill.functions.predicates import has_valid_amount, has_values, is_flagged
from tallymill.runtime.scratch import materialize


def segment_accounts(
    fact: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster accounts by transaction count, mean amount and share of flagged payments.

    Count and mean amount are log-transformed, and all three features are standardized.
    """
    payments = fact.filter(has_values("account_id") & has_valid_amount())
    accounts = materialize(
        payments.groupBy("account_id").agg(
            F.count("*").alias("transaction_count"),
            (F.sum("amount") / F.count("*")).cast("double").alias("mean_amount"),
            fraction(F.count_if(is_flagged()), F.count("*")).alias("flagged_share"),
        )
    )
    features = [
        F.log("transaction_count"),
        F.log("mean_amount"),
        F.col("flagged_share"),
    ]
    stats = accounts.agg(
        *(
            F.struct(F.avg(c), F.when(F.min(c) < F.max(c), F.stddev_pop(c)))
            for c in features
        )
    ).first()
    scaled_features = [
        (c - mean) / stddev for c, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled_features:
        return accounts.withColumn("segment", F.lit(0))

    features_df = accounts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=100,
        tol=1e-3,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
