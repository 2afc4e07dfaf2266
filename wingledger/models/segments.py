"""Member segmentation by redemption recency, frequency and miles (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import days_before
from wingledger.operators.transactions import completed
from wingledger.policy import Policy
from wingledger.sources.scratch import materialize

MEASURES = ("txns", "total_miles", "recency_days")
# A standard deviation this small is just floating-point error on a constant feature.
_CONSTANT_TOLERANCE = 1e-12


def build_rfm_features(
    transactions: DataFrame, members: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate each member's completed transactions into a count, total miles and days since the last feed date."""
    rfm = (
        completed(transactions, min_miles=1)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("txns"),
            F.sum("miles_redeemed").alias("total_miles"),
            F.greatest(days_before(policy.as_of, F.max("feed_date")), F.lit(0)).alias(
                "recency_days"
            ),
        )
    )
    return rfm.join(members, "member_id", "left_semi")


def assign_segments(rfm: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add ``segment_no`` by running k-means on the log-transformed, standardised RFM features.

    Segments are numbered from 1 in ascending order of centroid miles, so segment 1 always has the lowest.
    """
    rfm = materialize(rfm)
    log_features = [F.log1p(name) for name in MEASURES]
    stats = rfm.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    )
    member_count, means, stddevs = stats.first()
    if not member_count:
        return rfm.withColumn("segment_no", F.lit(1).cast("long"))

    scaled_features = [
        (feature - mean) / stddev if stddev > _CONSTANT_TOLERANCE else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    centroid_miles = [
        centroid[MEASURES.index("total_miles")] for centroid in model.clusterCenters()
    ]
    clusters_by_miles = sorted(
        range(len(centroid_miles)), key=centroid_miles.__getitem__
    )
    segment_no = F.array_position(F.lit(clusters_by_miles), F.col("prediction"))
    return model.transform(features_df).select(
        *rfm.columns, segment_no.alias("segment_no")
    )
