"""Recommend artists that a listener has not heard yet.

Artist-to-artist transitions within sessions are modelled as a sparse matrix plus a rank-one factor,
fitted on all edges. *Strong* edges, with at least a fixed share of their source artist's
transitions, are kept unchanged. *Weak* edges are pooled: each artist's weak share is redistributed
in proportion to each target's total incoming weak weight. Scoring therefore considers a bounded
number of candidates per heard artist, avoids a listener-artist cross join, and still returns the
model's exact top results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, try_divide

from playmart.analytics.affinity import artist_ties
from playmart.operators.events import plays
from playmart.operators.grouping import count_by, with_group_aggregates
from playmart.operators.joins import null_safe_join
from playmart.operators.ordering import top_per_group, with_global_row_index
from playmart.operators.rows import union_all
from playmart.session import run_in_parallel
from playmart.storage.scratch import materialize

# Pseudo-count added to each artist's transition total to down-weight rarely seen artists.
_SHRINKAGE = 5
_RANKS_PER_ROW = 4096

# To limit skew, a listener gets one extra salt bucket, and task, per this many heard artists.
_ARTISTS_PER_BUCKET = 256


class Recommender:
    """Artist recommender trained only on ``history``, a DataFrame of staged events."""

    def __init__(
        self, history: DataFrame, places: int = 10, min_strong_share: float = 0.01
    ):
        self._places = places
        play_counts = count_by(
            plays(history, "userid", "artist"), ["userid", "artist"], "plays"
        )
        self._heard, self._ties = run_in_parallel(
            history.sparkSession,
            [
                lambda: materialize(play_counts, "heard"),
                lambda: materialize(
                    _normalise_edge_weights(artist_ties(history), min_strong_share),
                    "ties",
                ),
            ],
        )
        self._artists = count_by(self._heard, ["artist"], "listeners")

    def recommendations(self) -> DataFrame:
        """Return each listener's top unheard artists.

        Ties are broken by incoming weak-edge weight, then listener count, then artist name.
        """
        weak_edges = self._ties.filter("NOT strong")
        outgoing = weak_edges.groupBy("artist").agg(
            expr("sum(weight) / first(moves) AS closeness")
        )
        incoming = weak_edges.groupBy("neighbour").sum("weight").toDF("artist", "pull")
        share = try_divide(col("pull"), incoming.agg(F.sum("pull")).scalar())
        pool = self._artists.join(
            incoming.withColumn("pull", share), "artist", "left"
        ).fillna(0)
        ranked = with_global_row_index(
            pool, [desc("pull"), desc("listeners"), "artist"], "rank"
        )

        # Sum as integers so that tie-breaking does not depend on the order of addition.
        affinity = expr("bigint(1e9 * log1p(plays) * coalesce(closeness, 0))")
        by_user = null_safe_join(self._heard, outgoing, ["artist"], "left").groupBy(
            "userid"
        )
        listeners = materialize(
            by_user.agg(F.sum(affinity).alias("pooled"), count("*").alias("artists")),
            "listeners",
        )
        neighbours = ranked.selectExpr("artist AS neighbour", "rank", "pull")
        strong_edges = null_safe_join(
            self._ties.filter("strong"), neighbours, ["neighbour"]
        )

        # Candidates are by far the largest dataset. Attach the scoring inputs before the fan-out
        # and identify artists by rank instead of name, so one shuffle of narrow rows is enough.
        # Aggregate only after that shuffle: map-side aggregation would hold too many candidates.
        salt = expr(f"rank % (artists DIV {_ARTISTS_PER_BUCKET} + 1) AS lane")
        candidate_cols = "userid", salt, "rank", expr("pooled * pull AS indirect")
        heard = null_safe_join(self._heard, listeners, ["userid"])
        candidate_dfs = [
            null_safe_join(heard, strong_edges, ["artist"]).select(
                *candidate_cols, affinity.alias("direct")
            ),
            self._leading(listeners, ranked).select(*candidate_cols),
            null_safe_join(heard, ranked, ["artist"]).select(
                *candidate_cols, lit(True).alias("heard")
            ),
        ]
        scored = (
            union_all(candidate_dfs)
            .repartition("userid", "lane")
            .groupBy("userid", "lane", "rank")
            .agg(
                expr("(coalesce(sum(direct), 0) + max(indirect)) / 1e9 AS score"),
                F.max("heard").alias("heard"),
            )
        )
        order_by = [desc("score"), "rank"]
        top_df = top_per_group(
            scored.filter("heard IS NULL"), ["userid"], order_by, self._places
        )
        top_df = null_safe_join(top_df, ranked, ["rank"]).withColumnRenamed(
            "userid", "user_id"
        )
        return top_df.select("user_id", "position", "artist", "score")

    def popularity_baseline(self) -> DataFrame:
        """Return each listener's most popular unheard artists, ranked by listener count."""
        ranked = with_global_row_index(
            self._artists, [desc("listeners"), "artist"], "rank"
        )
        candidates = self._leading(count_by(self._heard, ["userid"], "artists"), ranked)
        return self._best_unheard(
            candidates.select("userid", "rank", "artist"), ["rank"]
        )

    def hit_rates(self, recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
        """Return one row with the model and baseline hit rates on the holdout events.

        Test users are known listeners who play a known artist for the first time in the holdout.
        A hit is a test user who plays an artist recommended to them.
        """
        key_cols = ["userid", "artist"]
        known_pairs = plays(holdout, *key_cols).select(*key_cols).distinct()
        for key, training_df in (("userid", self._heard), ("artist", self._artists)):
            known_pairs = null_safe_join(
                known_pairs, training_df.select(key).distinct(), [key]
            )
        new_pairs = known_pairs.join(self._heard, key_cols, "left_anti")
        for hit_col, top_df in (
            ("hit", recommendations),
            ("baseline_hit", self.popularity_baseline()),
        ):
            flagged = top_df.selectExpr(
                "user_id AS userid", "artist", f"true AS {hit_col}"
            )
            new_pairs = new_pairs.join(flagged, key_cols, "left")
        return (
            new_pairs.groupBy("userid")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
            .selectExpr(
                "count(*) AS test_users",
                "try_divide(count(hit), count(*)) AS hit_rate",
                "try_divide(count(baseline_hit), count(*)) AS baseline_hit_rate",
            )
        )

    def _leading(self, listeners: DataFrame, ranked: DataFrame) -> DataFrame:
        """Return the top ``artists + places`` ranked artists for each listener.

        This leaves enough candidates to fill the list after excluding those already heard.
        """
        rank_limits = listeners.withColumn("last", col("artists") + (self._places - 1))
        ranks = rank_limits.selectExpr(
            "*", f"explode(sequence(0, last, {_RANKS_PER_ROW})) AS first"
        ).selectExpr(
            "*",
            f"explode(sequence(first, least(last, first + {_RANKS_PER_ROW - 1}))) AS rank",
        )
        return null_safe_join(ranks, ranked, ["rank"])

    def _best_unheard(self, candidates: DataFrame, order_by: list) -> DataFrame:
        unheard = candidates.join(self._heard, ["userid", "artist"], "left_anti")
        top_df = top_per_group(unheard, ["userid"], order_by, self._places)
        return top_df.withColumnRenamed("userid", "user_id")


def _normalise_edge_weights(edges: DataFrame, min_strong_share: float) -> DataFrame:
    with_totals = with_group_aggregates(
        edges, ["source"], expr(f"sum(weight) + {_SHRINKAGE} AS moves")
    )
    return with_totals.selectExpr(
        "source AS artist",
        "target AS neighbour",
        "weight",
        "moves",
        "weight / moves AS closeness",
        f"weight / moves >= {min_strong_share} AS strong",
    )
