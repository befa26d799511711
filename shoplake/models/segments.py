"""Customer segmentation by recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from shoplake.functions.dates import day_literal
from shoplake.functions.money import sum_money
from shoplake.scratch import materialize

SEGMENTS = 5
MAX_ITERATIONS = 50

# k-means stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def segment_customers(
    bronze: DataFrame, segments: int = SEGMENTS, seed: int = 42
) -> DataFrame:
    """Return each customer's ``recency``, ``frequency``, ``revenue`` and k-means ``segment``.

    Frequency and revenue are heavy-tailed, so they are log-transformed before clustering. All three
    features are standardised to have equal weight.
    """
    customers = materialize(
        bronze.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_date").alias("frequency"),
            sum_money("order_total").alias("revenue"),
        )
    )
    features = {
        "staleness": -unix_date("last_order"),
        "log_frequency": log1p("frequency"),
        "log_revenue": log1p(greatest("revenue", lit(0.0))),
    }
    stats = customers.agg(
        F.max("last_order").alias("today"),
        *(
            struct(avg(value), stddev_pop(value)).alias(name)
            for name, value in features.items()
        ),
    ).first()
    recency = datediff(day_literal(stats.today), "last_order").alias("recency")
    if stats.today is None:
        return customers.select(
            "customer_id", recency, "frequency", "revenue", lit(0).alias("segment")
        )

    scaled = {
        name: (value - stats[name][0]) / (stats[name][1] or 1.0)
        for name, value in features.items()
    }
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        customers.withColumns(scaled)
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select("customer_id", recency, "frequency", "revenue", "segment")
    )
