"""The models on held-out events, and their independence of anything after the cutoff."""

from __future__ import annotations

import json
import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from playmart.functions.times import timestamp_literal
from playmart.learning import propensity, queries
from playmart.learning.queries import CUTOFF
from playmart.learning.recommendations import Recommender
from playmart.learning.segments import DAY_PARTS, segment_listeners
from playmart.sources.dataset import Dataset
from tests.support import (
    at,
    event,
    create_events_df,
    to_sorted_rows,
    run_sql,
    get_shared_data_dir,
    run_reference_query,
)


def auc(positives, negatives):
    """The chance that a positive scores above a negative."""
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def get_artists_by_user(folder, condition):
    heard = defaultdict(set)
    text = f"""SELECT userid, artist FROM staging_events
        WHERE page = 'NextSong' AND (userid || artist) IS NOT NULL AND ts {condition}"""
    for user, artist in to_sorted_rows(run_sql(folder, text)):
        heard[user].add(artist)
    return heard


@pytest.fixture
def reported_quality(caplog):
    caplog.set_level(logging.INFO, "playmart")

    def last_report():
        records = [
            record for record in caplog.records if record.name == queries.__name__
        ]
        return json.loads(records[-1].args[-1])

    return last_report


def test_every_listener_gets_a_full_list_of_unheard_artists(spark, awkward):
    history = get_artists_by_user(awkward, f"< '{CUTOFF}'")
    known = set().union(*history.values())
    lists = defaultdict(list)
    for user, *entry in to_sorted_rows(queries.recommend_artists(spark, awkward)):
        lists[user].append(entry)
    assert lists.keys() == {user for user, heard in history.items() if heard != known}
    for user, entries in lists.items():
        positions, artists, scores = zip(*entries)
        assert positions == tuple(range(1, min(10, len(known - history[user])) + 1))
        assert (
            len(set(artists)) == len(artists) and set(artists) <= known - history[user]
        )
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_on_later_plays(spark, reported_quality):
    folder = get_shared_data_dir("sf0.1")
    history, later = (
        get_artists_by_user(folder, f"{sign} '{CUTOFF}'") for sign in ("<", ">=")
    )
    audiences = Counter(artist for heard in history.values() for artist in heard)
    popular = sorted(audiences, key=lambda artist: (-audiences[artist], artist))
    recommended = defaultdict(set)
    for row in queries.recommend_artists(spark, folder).collect():
        recommended[row.user_id].add(row.artist)

    tested = [
        user
        for user, heard in history.items()
        if (later[user] - heard) & audiences.keys()
    ]
    hits = sum(bool(later[user] & recommended[user]) for user in tested)
    baseline = sum(
        bool(
            later[user].intersection(
                [a for a in popular if a not in history[user]][:10]
            )
        )
        for user in tested
    )
    assert hits > 1.2 * baseline
    assert reported_quality() == {
        "test_users": len(tested),
        "hit_rate": pytest.approx(hits / len(tested)),
        "baseline_hit_rate": pytest.approx(baseline / len(tested)),
    }


@pytest.mark.parametrize(
    ("query", "statement", "least_auc", "most_bias"),
    [
        (queries.predict_churn, "churn_outcomes", 0.7, 0.1),
        (queries.predict_upgrade, "upgrade_outcomes", 0.6, 0.05),
    ],
)
def test_predictions_rank_and_calibrate_on_the_next_four_weeks(
    spark, reported_quality, query, statement, least_auc, most_bias
):
    folder = get_shared_data_dir("sf0.1")
    truth = to_sorted_rows(run_reference_query(folder, statement), "user_id", "outcome")
    outcomes = np.array([outcome for _, outcome in truth])
    scores = np.array(
        [
            row[1]
            for row in to_sorted_rows(query(spark, folder), "user_id", "probability")
        ]
    )
    measured = auc(scores[outcomes], scores[~outcomes])
    assert measured >= least_auc
    assert abs(scores.mean() - outcomes.mean()) <= most_bias
    assert reported_quality()["auc"] == pytest.approx(measured, abs=0.01)


def test_events_from_the_cutoff_on_change_no_recommendation(spark, tmp_path):
    folder = get_shared_data_dir("sf0.001")
    history = Dataset(spark, folder).events.where(col("ts") < timestamp_literal(CUTOFF))
    history.write.parquet(str(tmp_path / "staging_events.parquet"))
    lists = [
        to_sorted_rows(queries.recommend_artists(spark, data))
        for data in (folder, tmp_path)
    ]
    assert lists[0] == lists[1] != []


def test_even_the_weakest_ties_count(spark):
    moves = [*range(300), *[299] * 9, 298]
    rows = [
        event(userid="all", sessionid=str(session), ts=at(step), artist=artist)
        for session, target in enumerate(moves)
        for step, artist in enumerate(("Hub", f"artist {target}"))
    ]
    model = Recommender(
        create_events_df(spark, [*rows, event(userid="new", artist="Hub")]), places=300
    )
    found = to_sorted_rows(model.recommendations(), "position", "artist", "score")
    shares = {
        f"artist {n}": count / (len(moves) + 5) for n, count in Counter(moves).items()
    }
    assert [artist for _, artist, _ in found[:2]] == ["artist 299", "artist 298"]
    assert {artist: score / np.log(2) for _, artist, score in found} == pytest.approx(
        shares
    )


@pytest.mark.parametrize("question", [propensity.CHURN, propensity.UPGRADE])
def test_events_from_the_cutoff_on_change_no_prediction(spark, question):
    events = Dataset(spark, get_shared_data_dir("sf0.01")).events
    everything, history = (
        dict(
            to_sorted_rows(
                propensity.predict(rows, question, CUTOFF), "user_id", "probability"
            )
        )
        for rows in (events, events.where(col("ts") < timestamp_literal(CUTOFF)))
    )
    assert everything == pytest.approx(history, abs=1e-7)
    assert len(set(everything.values())) > 10


def test_segments_are_tight_and_each_listener_is_in_the_nearest(spark):
    found = queries.listener_segments(spark, get_shared_data_dir("sf0.01")).toPandas()
    points = found[list(DAY_PARTS)].to_numpy()
    segments = found["segment"].to_numpy()
    means = np.array([points[segments == number].mean(axis=0) for number in range(4)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - means[segments]) ** 2).sum() <= 0.6 * points.var(
        axis=0
    ).sum() * len(points)


def test_listeners_who_are_all_alike_share_one_segment(spark):
    events = create_events_df(spark, [event(userid=user) for user in "abc"])
    assert (
        to_sorted_rows(segment_listeners(events), "afternoon", "segment")
        == [(1.0, 0)] * 3
    )
