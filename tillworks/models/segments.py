"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_named_concurrently
from tillworks.functions.money import finite_or_null
from tillworks.storage.scratch import materialize

_MEASURES = ("recency_days", "frequency", "monetary")
_NUM_INITIALISATIONS = 4


def segment_customers(rfm: DataFrame, num_segments: int) -> DataFrame:
    """Cluster customers by their RFM measures and add a zero-based ``segment`` column.

    Measures are log-transformed, so a guest account does not form its own cluster, and then
    standardised. K-means is sensitive to initialisation, so the lowest-cost run is kept.
    """
    rfm = materialize(rfm)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))

    log_measures = (
        F.log1p(F.greatest(finite_or_null(F.col(name)), F.lit(0))) for name in _MEASURES
    )
    log_rfm = rfm.withColumn("logs", array_to_vector(F.array(*log_measures)))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_rfm).transform(log_rfm)

    def build_kmeans(seed: int) -> KMeans:
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        )

    fit_tasks = {
        seed: partial(build_kmeans(seed).fit, scaled)
        for seed in range(_NUM_INITIALISATIONS)
    }
    models = run_named_concurrently(rfm.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*rfm.columns, "segment")
