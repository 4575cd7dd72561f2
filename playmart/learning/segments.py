"""Segment listeners by the time of day they listen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, expr, lit

from playmart.operators.events import plays
from playmart.storage.scratch import materialize_with_metrics

# Six-hour periods, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def day_part_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each listener's plays in each part of the day."""
    return (
        plays(events, "userid", "ts")
        .selectExpr("userid AS user_id", "ts")
        .distinct()
        .withColumn("part", expr("hour(ts) DIV 6"))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"count_if(part = {i}) / count(*) AS {p}")
                for i, p in enumerate(DAY_PARTS)
            )
        )
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Return day-part shares with a k-means ``segment``, numbered from early to late listeners."""
    shares, metrics = materialize_with_metrics(
        day_part_shares(events), "day-parts", users=count("*")
    )
    if not metrics["users"]:
        return shares.withColumn("segment", lit(0))
    features_df = shares.select(array_to_vector(array(*DAY_PARTS)).alias("features"))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, solver="row").fit(
        features_df
    )
    centres = sorted(
        model.clusterCenters(), key=lambda centre: centre @ range(len(DAY_PARTS))
    )
    distances = array(*map(_squared_distance, centres))
    nearest_index = array_position(distances, array_min(distances)) - 1
    return shares.withColumn("segment", nearest_index.cast("int"))


def _squared_distance(centre: Sequence[float]) -> Column:
    terms = (f"pow({part} - {share}D, 2)" for part, share in zip(DAY_PARTS, centre))
    return expr(" + ".join(terms))
