"""End-to-end tests: load seven synthetic songs and eight events from JSON and check known results."""

from __future__ import annotations

import json
import re

import pytest

from playmart.analytics import overview
from playmart.cli import main
from playmart.operators.grouping import percent_of_total
from playmart.operators.ordering import with_global_row_index
from playmart.plans.loading import run_etl, build_star_from_staging
from playmart.plans.star import StarRules
from playmart.registry import all_queries
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.storage.warehouse import Warehouse
from tests.support import to_sorted_rows, get_shared_data_dir, write_files

SONG_KEYS = ("song_id", "title", "artist_id", "artist_name", "artist_location")
SONG_KEYS += ("artist_latitude", "artist_longitude", "duration", "year")
SONG_FILES = {
    "A/A/A": ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.91, 10.75, 152.92036, 0),
    "A/A/B": ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.91, 10.75, 152.92036, 0),
    "A/B/C": ("SO2", "Beta", "AR1", "Ann feat. Bo", "", None, None, 200.5, 1999),
    "A/C/A": ("SO4", "Gamma", "AR2", "Cy", " ", -33.87, 151.21, 99.4, 2010),
    "A/C/B": ("", "Orphan", "", "Nobody", None, None, None, 10.0, 2001),
    "A/D/V": ("SO3", "Alpha", "AR1", "Ann", "Bergen", 60.39, 5.32, 153.2, 2005),
    "A/D/W": ("SO5", "Delta", "AR3", "Di", "Rome", 41.9, 12.5, 60.0, 2015),
}

EVENT_KEYS = ("ts", "userId", "level", "page", "song", "artist", "length")
EVENTS = [
    (1541105830796, "1", "free", "NextSong", "Alpha", "Ann", 152.92036),
    (1541105830796, "1", "free", "NextSong", "Alpha", "Ann", 152.92036),
    (1541289600000, "1", "paid", "NextSong", "Gamma", "Cy", 98.6),
    (1541289601000, "2", "free", "NextSong", "Gamma", "Cy", 99.6),
    (1541289602000, "2", "free", "Error", "Gamma", "Cy", 99.4),
    (1541289603000, "", "free", "Home", None, None, None),
    (1546214400000, "2", "free", "NextSong", "Beta", "Ann feat. Bo", 200.5),
    (1546214401000, "2", "free", "NextSong", "alpha", "Ann", 152.92036),
]
USERS_BY_ID = {
    "1": {"firstName": "Una", "lastName": "One", "gender": "F", "sessionId": 10},
    "2": {"firstName": "Tam", "lastName": "Two", "gender": "M", "sessionId": 20},
    "": {},
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    lines = [
        json.dumps(dict(zip(EVENT_KEYS, row)) | USERS_BY_ID[row[1]]) for row in EVENTS
    ]
    logs = {"2018/11/2018-11-04-events.json": "\n".join(lines)}
    songs = {
        f"{p}/TR.json": json.dumps(dict(zip(SONG_KEYS, s)))
        for p, s in SONG_FILES.items()
    }
    root = tmp_path_factory.mktemp("landing")
    return write_files(root / "logs", logs), write_files(root / "songs", songs)


@pytest.fixture(scope="module")
def loaded(spark, sources, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    run_etl(warehouse, *sources, prefixes=100, strict=True)
    return warehouse


def test_table_row_counts(loaded):
    assert dict(to_sorted_rows(loaded.row_counts(), "table_name", "row_count")) == {
        "staging_events": 8,
        "staging_songs": 6,
        "songplays": 5,
        "users": 3,
        "songs": 4,
        "artists": 4,
        "time": 5,
    }


def test_table_contents(loaded):
    facts = loaded[SONGPLAYS].read().drop("songplay_id")
    indexed_rows = to_sorted_rows(
        with_global_row_index(facts, facts.columns, "n"), "n", "song_id"
    )
    assert indexed_rows == list(enumerate(["SO1", "SO3", "SO4", "SO4", "SO2"]))
    user_rows = to_sorted_rows(loaded[USERS].read(), "user_id", "level")
    assert user_rows == [("1", "free"), ("1", "paid"), ("2", "free")]
    assert ("SO1", "Alpha", "AR1", "0", 152.92036) in to_sorted_rows(
        loaded[SONGS].read()
    )
    assert ("AR1", "Ann", "Oslo", "60", 11.0) in to_sorted_rows(loaded[ARTISTS].read())
    time_rows = to_sorted_rows(
        loaded[TIME].read(), "start_time", "week", "weekday", "year"
    )
    assert [row[1:] for row in time_rows] == [(44, 44, 2018)] * 3 + [(1, 1, 2018)] * 2


def test_overview_reports(loaded):
    facts, users, artists = (
        loaded[spec].read() for spec in (SONGPLAYS, USERS, ARTISTS)
    )
    assert to_sorted_rows(percent_of_total(users, "level")) == [
        ("free", 200 / 3),
        ("paid", 100 / 3),
    ]
    assert to_sorted_rows(percent_of_total(users, "gender")) == [
        ("F", 200 / 3),
        ("M", 100 / 3),
    ]
    by_month = overview.count_monthly_plays(facts, loaded[TIME].read())
    assert to_sorted_rows(by_month) == [(2018, 11, 3), (2018, 12, 1)]
    by_user_level = overview.count_artist_plays_by_user_level(
        facts, users, artists, "Ann"
    )
    assert to_sorted_rows(by_user_level) == [("free", 6), ("paid", 4)]
    by_event_level = overview.count_artist_plays_by_event_level(facts, artists).filter(
        "artist_name = 'Ann'"
    )
    assert to_sorted_rows(by_event_level) == [("Ann", "free", 3, 2, 100.0)]


def test_optional_star_rules(loaded):
    rules = StarRules(
        plays_only=True, listener_location=True, true_weekday=True, one_per_key=True
    )
    star = build_star_from_staging(loaded, rules)
    assert to_sorted_rows(star.facts, "location") == [(None,)] * 4
    assert to_sorted_rows(star.rows(USERS), "user_id", "level") == [
        ("1", "paid"),
        ("2", "free"),
    ]
    assert to_sorted_rows(star.rows(ARTISTS), "name", "location") == [
        ("Ann", "Bergen"),
        ("Cy", None),
    ]
    assert [
        day for _, day in to_sorted_rows(star.rows(TIME), "start_time", "weekday")
    ] == [4, 0, 0, 1, 1]


def test_cli_loads_reports_and_resets(spark, sources, tmp_path, capsys):
    location = str(tmp_path / "warehouse")

    def run_cli(*args):
        main(args, spark)
        return capsys.readouterr().out.replace(" ", "")

    assert "|songs|0|0|" in run_cli("create", location)
    assert "|songs|5|0|" in run_cli("etl", location, *sources, "--load-id", "first")
    assert "|staging_songs|7|0|" in run_cli(
        "etl", location, *sources, "--load-id", "first"
    )
    assert "|free|6|" in run_cli("report", location, "artist", "--name", "Ann")
    assert "|songplays|10|0|" in run_cli("load", location)
    assert "|2018|11|12|" in run_cli("report", location, "months")
    assert "|10|" in run_cli(
        "sql", location, "SELECT count(DISTINCT songplay_id) FROM songplays"
    )
    reset_output = run_cli("reset", location)
    assert "|songs|0|0|" in reset_output and "|staging_songs|7|0|" in reset_output
    assert len(run_cli("unused", location).splitlines()) == 10


def test_cli_lists_and_runs_registered_queries(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *all_queries()
    ]
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "users_by_level",
            get_shared_data_dir("sf0.001"),
            "--output",
            output_path,
        ],
        spark,
    )
    assert sum(
        row.pct for row in spark.read.parquet(output_path).collect()
    ) == pytest.approx(100)


def test_incremental_update_is_idempotent_and_backfills_old_events(
    spark, sources, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    run_etl(warehouse, *sources)
    initial_rows = to_sorted_rows(warehouse[SONGPLAYS].read())
    plays = [EVENTS[0], (1546300800000, "2", "paid", "NextSong", "Delta", "Di", 60)]
    lines = [
        json.dumps(dict(zip(EVENT_KEYS, row)) | USERS_BY_ID[row[1]]) for row in plays
    ]
    late_song = dict(zip(SONG_KEYS, SONG_FILES["A/A/A"])) | {
        "song_id": "SO6",
        "title": "alpha",
    }
    logs_dir = write_files(
        tmp_path / "logs", {"2019-01-01-events.json": "\n".join(lines)}
    )
    songs_dir = write_files(
        tmp_path / "songs", {"A/A/A/TR.json": json.dumps(late_song)}
    )

    for _ in range(2):
        main(
            [
                "update",
                warehouse.location,
                logs_dir,
                songs_dir,
                "--load-id",
                "new-year",
            ],
            spark,
        )
    main(["compact", warehouse.location, "songplays"], spark)
    facts = warehouse[SONGPLAYS].read()
    assert to_sorted_rows(facts)[:5] == initial_rows
    assert sorted(row[4] for row in to_sorted_rows(facts)[5:]) == ["SO5", "SO6"]
    by_month = overview.count_monthly_plays(facts, warehouse[TIME].read())
    assert to_sorted_rows(by_month) == [(2018, 11, 3), (2018, 12, 2), (2019, 1, 1)]
