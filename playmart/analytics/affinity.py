"""Artist affinity and listener similarity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from playmart.operators.baskets import MAX_NARROW_BASKET_ITEMS, Baskets
from playmart.operators.events import (
    SESSION_KEY,
    plays,
    sequence_session_plays,
    session_artists,
)
from playmart.operators.graphs import communities, page_rank
from playmart.operators.grouping import count_by
from playmart.operators.joins import null_safe_join, hint_shuffle_join
from playmart.operators.ordering import top_per_group
from playmart.operators.rows import union_all
from playmart.operators.similarity import find_similar_sets
from playmart.storage.scratch import materialize


def count_artist_transitions(events: DataFrame) -> DataFrame:
    """Count direct in-session transitions from ``source`` to ``target`` artist as ``weight``."""
    transitions = sequence_session_plays(events, ["artist"]).filter(
        "artist != next.artist"
    )
    edges = transitions.selectExpr("artist AS source", "next.artist AS target")
    return count_by(edges, edges.columns, "weight")


def artist_ties(events: DataFrame) -> DataFrame:
    """Return symmetric edges weighted by the total transitions between each pair of artists."""
    symmetric_edges = count_artist_transitions(events).selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    return symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def find_similar_artists(
    events: DataFrame,
    top_n: int = 10,
    min_support: int = 2,
    narrow_items: int = MAX_NARROW_BASKET_ITEMS,
) -> DataFrame:
    """Return each artist's ``top_n`` most similar artists by Jaccard similarity of sessions."""
    baskets = Baskets(session_artists(events), narrow_items)
    pairs = _with_supports(baskets.pairs(min_support, best=top_n), baskets, "ab")
    similarities = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (artist, other_artist)",
        "shared",
        "shared / (support_a + support_b - shared) AS similarity",
    )
    ranked = top_per_group(
        similarities, ["artist"], [desc("similarity"), "other_artist"], top_n
    )
    return ranked.select("artist", "position", "other_artist", "shared", "similarity")


def find_frequent_itemsets(
    events: DataFrame, one_in: int = 1000, narrow_items: int = MAX_NARROW_BASKET_ITEMS
) -> DataFrame:
    """Find artist pairs and triples that occur in at least ``1 / one_in`` of sessions (minimum 2).

    Uses Apriori pruning: an itemset can only be frequent if all its subsets are, so infrequent
    artists are dropped before counting pairs, and infrequent pairs before counting triples.
    """
    items = materialize(session_artists(events), "session-artists")
    num_sessions = items.select("basket").distinct().count()
    min_support = max(2, -(-num_sessions // one_in))
    frequent_items = count_by(items, ["item"], "support").filter(
        f"support >= {min_support}"
    )
    baskets = Baskets(
        null_safe_join(items, frequent_items, ["item"]).drop("support"), narrow_items
    )
    pairs = materialize(baskets.pairs(min_support), "frequent-pairs")
    itemsets = _with_supports(
        union_all([pairs, baskets.triples(pairs, min_support)]), baskets, "abc"
    )
    expected_support = " * ".join(
        f"coalesce(support_{name} / {num_sessions or 1}, 1)" for name in "abc"
    )
    return itemsets.selectExpr(
        "a AS artist_1",
        "b AS artist_2",
        "c AS artist_3",
        "shared AS sessions",
        f"shared / {num_sessions or 1} / ({expected_support}) AS lift",
    )


def compute_artist_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank on the graph of in-session artist transitions."""
    artists = (
        plays(events, *SESSION_KEY, "ts", "artist")
        .selectExpr("artist AS node")
        .distinct()
    )
    return page_rank(
        artists, count_artist_transitions(events), iterations, damping
    ).toDF("artist", "score")


def scenes(events: DataFrame) -> DataFrame:
    """Assign every played artist to a scene: a community with above-chance transition counts.

    A scene is named after its highest-degree artist. ``ties`` is the artist's weighted degree and
    ``loyalty`` is the fraction of it within the scene. Isolated artists form singleton scenes.
    """
    edges = materialize(artist_ties(events), "artist-ties")
    artists = plays(events, "artist").selectExpr("artist AS node").distinct()
    labels = materialize(communities(artists, edges), "scenes")
    scene_names = labels.groupBy("community").agg(
        expr("min(struct(-degree, node)).node AS scene"), count("*").alias("scene_size")
    )
    return null_safe_join(
        labels, hint_shuffle_join(scene_names), ["community"]
    ).selectExpr(
        "node AS artist",
        "scene",
        "scene_size",
        "degree AS ties",
        "try_divide(inside, degree) AS loyalty",
    )


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Find listener pairs with artist-set similarity of at least ``threshold``. May miss a few."""
    user_artists = plays(events, "userid", "artist").selectExpr(
        "userid AS owner", "artist AS item"
    )
    pairs = find_similar_sets(user_artists.distinct(), threshold, min_artists)
    return pairs.toDF("user_a", "user_b", "shared", "similarity")


def _with_supports(
    itemsets: DataFrame, baskets: Baskets, item_columns: str
) -> DataFrame:
    for name in item_columns:
        itemsets = null_safe_join(
            itemsets, baskets.supports().toDF(name, f"support_{name}"), [name], "left"
        )
    return itemsets
