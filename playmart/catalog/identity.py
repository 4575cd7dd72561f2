"""Entity resolution for artist and song ids that are linked directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rint

from playmart.functions.conversion import is_finite
from playmart.operators.graphs import connected_components, build_edges_by_tag
from playmart.operators.ordering import with_next
from playmart.operators.rows import filter_non_null

_SECONDS_PER_SLICE = 2**16


def cluster_artists(songs: DataFrame) -> DataFrame:
    """Cluster artist ids by shared names; return each id with its cluster's lowest id and size."""
    names = (
        filter_non_null(songs, "artist_id", "artist_name")
        .select("artist_id", "artist_name")
        .distinct()
    )
    edges = build_edges_by_tag(names, "artist_id", ["artist_name"])
    clusters = connected_components(_ids(songs, "artist_id"), edges)
    return clusters.toDF("artist_id", "cluster_id", "cluster_size")


def group_duplicate_recordings(songs: DataFrame) -> DataFrame:
    """Return each song id with the canonical (lowest) id and size of its duplicate group.

    Ids are linked when artist name and title match and durations differ by at most one second.
    Durations that round to the same second always qualify, so each bucket needs only a star graph,
    plus one edge to the next bucket if their closest durations are within the tolerance.
    """
    blocking_key = ["artist_name", "title"]
    bucketed_songs = (
        filter_non_null(songs, "song_id", *blocking_key)
        .filter(is_finite(col("duration")))
        .select(*blocking_key, "song_id", "duration", rint("duration").alias("cell"))
    )
    buckets = bucketed_songs.groupBy(*blocking_key, "cell").agg(
        F.min("song_id").alias("song_id"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
    )
    bucket_slice = floor(col("cell") / _SECONDS_PER_SLICE)
    cross_bucket_edges = (
        with_next(buckets, blocking_key, ["cell", "shortest", "song_id"], bucket_slice)
        .filter("next.shortest - longest <= 1")
        .selectExpr("song_id AS a", "next.song_id AS b")
    )
    edges = build_edges_by_tag(
        bucketed_songs, "song_id", [*blocking_key, "cell"]
    ).union(cross_bucket_edges)
    groups = connected_components(_ids(songs, "song_id"), edges)
    return groups.toDF("song_id", "canonical_id", "group_size")


def _ids(songs: DataFrame, column: str) -> DataFrame:
    return filter_non_null(songs, column).select(col(column).alias("node")).distinct()
