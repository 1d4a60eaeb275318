"""Segment customers with k-means on their distribution of orders across categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import LongType, StringType, StructType

from tillbook.schemas import optional
from tillbook.skew import lookup_join
from tillbook.sources.scratch import materialize

_PROFILE_SCHEMA = StructType(
    optional(customer_id=StringType(), order_count=LongType(), profile=VectorUDT())
)
# k-means|| initialization steps: start with the default and retry with more if a cluster is empty.
_KMEANS_INIT_STEPS = (2, 5, 10, 20)


def build_category_profiles(facts: DataFrame) -> DataFrame:
    """Return each customer's ``order_count`` and a sparse ``profile`` vector of category shares."""
    counts = materialize(facts.groupBy("customer_id", "category").count())
    index = row_number().over(Window.orderBy("category")) - 1
    categories = materialize(
        counts.select("category").distinct().withColumn("index", index)
    )
    customers = (
        lookup_join(counts, categories, ["category"])
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("order_count"),
            sort_array(collect_list(struct("index", "count"))).alias("cells"),
        )
    )
    # This struct matches the Parquet layout of a sparse ML vector, so it can be read back as one.
    profile = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(categories.count()).alias("size"),
        col("cells.index").alias("indices"),
        transform("cells.count", lambda count: count / col("order_count")).alias(
            "values"
        ),
    )
    return materialize(
        customers.select("customer_id", "order_count", profile.alias("profile")),
        _PROFILE_SCHEMA,
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 6, seed: int = 1
) -> KMeansModel:
    """Fit k-means on the distinct profiles, weighted by customer count."""
    distinct_profiles = materialize(profiles.groupBy("profile").count())
    expected_clusters = min(num_segments, distinct_profiles.count())
    estimator = KMeans(
        featuresCol="profile",
        weightCol="count",
        predictionCol="segment",
        k=num_segments,
        maxIter=40,
        tol=2e-3,
    )
    for init_steps in _KMEANS_INIT_STEPS:
        model = (
            estimator.setInitSteps(init_steps)
            .setSeed(seed + init_steps)
            .fit(distinct_profiles)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    return model


def segment_customers(
    facts: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each customer's order count and zero-based ``segment``."""
    profiles = build_category_profiles(facts)
    if profiles.isEmpty():
        labelled = profiles.withColumn("segment", lit(0))
    else:
        labelled = fit_segments(profiles, num_segments, seed).transform(profiles)
    return labelled.drop("profile")
