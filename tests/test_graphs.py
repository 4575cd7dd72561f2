"""Test graph algorithms against brute-force results and on graphs with a known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from playmart.analytics.affinity import scenes
from playmart.analytics.queries import artist_communities, artist_influence_rank
from playmart.operators.graphs import (
    ConvergenceError,
    communities,
    connected_components,
)
from playmart.session import create_local_df
from tests.support import (
    at,
    event,
    create_events_df,
    to_sorted_rows,
    run_sql,
    get_shared_data_dir,
)


def test_connected_components_of_chain_star_cycle_and_isolated_node(spark):
    ids = random.Random(0).sample(range(1000), 341)
    chain = ids[:200]
    star = ids[200:330]
    cycle = ids[330:340]
    isolated = ids[340:]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    actual = connected_components(
        create_local_df(spark, zip(ids), "node int"),
        create_local_df(spark, edges * 2, "a int, b int"),
    )
    expected = [
        (n, min(nodes), len(nodes))
        for nodes in (chain, star, cycle, isolated)
        for n in nodes
    ]
    assert to_sorted_rows(actual) == sorted(expected)


def test_influence_rank_matches_reference_pagerank(spark, awkward):
    plays = to_sorted_rows(
        run_sql(
            awkward,
            """SELECT DISTINCT userid, sessionid, ts, artist FROM staging_events
            WHERE page = 'NextSong' AND (userid || sessionid || ts || artist) IS NOT NULL""",
        )
    )
    edges = defaultdict(Counter)
    for _, session in groupby(plays, key=lambda row: row[:2]):
        for source, target in pairwise(row[3] for row in session):
            if source != target:
                edges[source][target] += 1
    artists = {row[3] for row in plays}
    assert artists - edges.keys(), "the data should have artists that lead nowhere"

    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        next_scores = dict.fromkeys(artists, 0.15 / len(artists))
        for artist, score in scores.items():
            targets = edges.get(artist, Counter(artists))
            for target, weight in targets.items():
                next_scores[target] += 0.85 * score * weight / targets.total()
        scores = next_scores
    assert dict(to_sorted_rows(artist_influence_rank(spark, awkward))) == pytest.approx(
        scores, rel=1e-10
    )


def test_planted_communities_are_detected_despite_hub_artist(spark):
    rng = random.Random(1)
    rows = [event(artist="Hermit"), event(artist=None)]
    for session in range(150):
        genre = "abc"[session % 3]
        for step in range(8):
            artist = "Star" if rng.random() < 0.3 else f"{genre}{rng.randrange(8)}"
            rows.append(event(sessionid=f"s{session}", ts=at(step), artist=artist))
    actual = {
        row.artist: row for row in scenes(create_events_df(spark, rows)).collect()
    }

    labels_by_genre = [
        {actual[f"{genre}{n}"].scene for n in range(8)} for genre in "abc"
    ]
    assert [len(labels) for labels in labels_by_genre] == [1, 1, 1]
    assert len(set.union(*labels_by_genre)) == 3
    assert tuple(actual["Hermit"]) == ("Hermit", "Hermit", 1, 0, None)
    assert (actual["Star"].scene, actual["Star"].scene_size) == ("Star", 9)


def test_artist_communities_exceed_modularity_threshold(spark):
    rows = artist_communities(spark, get_shared_data_dir("sf0.01")).collect()
    total_weight = sum(row.ties for row in rows)
    volumes = Counter()
    for row in rows:
        volumes[row.scene] += row.ties
    internal_fraction = (
        sum(row.ties * (row.loyalty or 0) for row in rows) / total_weight
    )
    null_model_fraction = sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
    assert internal_fraction - null_model_fraction > 0.2
    assert Counter(row.scene for row in rows) == {
        row.scene: row.scene_size for row in rows
    }


def test_community_detection_raises_if_not_converged(spark):
    offsets = spark.range(30).selectExpr(
        "id AS source", "explode(array(1, 29)) AS step"
    )
    edges = offsets.selectExpr(
        "source", "(source + step) % 30 AS target", "1 AS weight"
    )
    with pytest.raises(ConvergenceError, match="2 passes"):
        communities(spark.range(30).toDF("node"), edges, max_passes=2)
