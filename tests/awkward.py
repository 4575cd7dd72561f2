"""A small synthetic dataset of edge cases. All names and malformed records are fictitious.

Values are sampled from small pools so that ties, duplicates, key collisions and nulls often co-occur.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from playmart.sources.mapping import EVENT_KEYS
from tests.support import event, song, write_dataset

ARTISTS = [
    "The Ombrel Quivets",
    "Ann",
    "ann",
    " Ann ",
    "Bo\u00e9",
    "Boe\u0301",
    "",
    "～",
    "😀",
]
TITLES = ["Alpha", "alpha", "Alpah", "Al  pha", "Al pha\t", "A", ""]
TITLES += ["ワタキビ", "ワタキ", "a😀b", "a😁b"]
DURATIONS = [
    99.4,
    98.6,
    99.5,
    100.5,
    101.5,
    102.6,
    30.0,
    0.0,
    -0.5,
    1e300,
    math.nan,
    math.inf,
]
LENGTHS = [99, 99, 100, 101, 102, 30, 0, -1, 90_000, 10**17]
USERS = ["1", "1", "1", "2", "10", "", " 1", "3", "4", "5", "11"]
PAGES = ["NextSong"] * 12 + [
    "Like",
    "Dislike",
    "Error",
    "Upgrade",
    "SubmitUpgrade",
    "nextsong",
]

# Year and month boundaries, job cutoffs, and the New York DST gap and overlap.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 11, 3, 1, 15),
    datetime(2024, 12, 29, 23, 30),
    datetime(2025, 1, 2, 8),
    datetime(2025, 1, 24),
    datetime(2025, 1, 31, 23, 59, 30),
    datetime(2025, 2, 20, 23, 30),
    datetime(2025, 2, 27, 5, 30),
    datetime(2025, 2, 28, 23),
    datetime(2025, 3, 9, 1, 59, 30),
]
OFFSETS = [
    0,
    0,
    0.000001,
    29.999,
    30,
    60,
    99,
    100,
    1800,
    1830.001,
    3600,
    5430.002,
    86_400,
]

EDGE_CASE_LINES = [
    "",
    " \t",
    "collector restarted",
    '{"artist":"cut off',
    '[{"artist":"Ann"}]',
    "null",
    "12",
    "{}",
    "{'artist':'single quotes'}",
    '{"length":"n/a","ts":"pending"}',
    '{"itemInSession":2147483648}',
    '{"itemInSession":1.5}',
    '{"length":1e18}',
    '{"length":"NaN"}',
    '{"length":true}',
    '{"ts":1.5}',
    '{"length":-2.5,"ts":-1,"itemInSession":"7"}',
    '{"length":1.5e2,"ts":" ","itemInSession":""}',
    ' { "song" : ":1.50" , "registration" : 1540919166796.0 , "userId" : 7 }\r',
    '{"useragent":"lower","userAgent":"camel","ctx":{"page":"inner","n":[1.0]},"appBuild":12}',
    '{"\\u0070age":"escaped key","referrer":"\\"quoted\\\\"}',
    json.dumps(
        {"song": "a" * 255 + "é", "artist": "€" * 100, "location": "😀" * 64 + "x"}
    ),
    json.dumps({"song": " " * 300, "lastName": " ", "firstName": "\v\f", "userId": ""}),
]

EDGE_CASE_SONG_FILES = {
    "song_data/A/A/A/empty.json": "",
    "song_data/A/B/A/only-empty.json": "",
    "song_data/A/A/B/blank.json": " \n",
    "song_data/A/C/A/cut.json": '{"song_id": "SO',
    "song_data/A/C/A/fine.json": '{"song_id": "SO7"}',
    "song_data/A/D/V/deeper/last in.json": '{\n "song_id": "SO8",\n "artist_latitude": -0.5\n}',
    "song_data/A/D/W/_first+out%41.json": '{"song_id": "SO9", "duration": "1e2", "year": "1999"}',
    "song_data/B/A/A/year.json": '{"year": 32768}',
    "song_data/B/A/B/infinite.json": '{"duration": "Infinity"}',
    "song_data/B/A/C/suffix.json": '{"duration": "1f", "artist_longitude": "east"}',
    "song_data/A/A/stray.json": '{"song_id": "stray"}',
    "song_data/A/A/a/lower.json": '{"song_id": "lower"}',
    "elsewhere/A/A/A/[odd]:{name}.json": '{"song_id": "elsewhere"}',
}

LOG_FILES = [
    "log_data/2025/03/2025-03-21-events.json",
    "log_data/2025/03/2025-03-21-events-2.json",
    "log_data/2025/02/2025-02-30-events.json",
    "log_data/2025-04-01/_spare copy~1.json",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    songs = [_song(rng) for _ in range(150)]
    events = [_random_event(rng, songs) for _ in range(900)]
    events += [
        {**row, "log_date": _random_log_date(rng, row["ts"])}
        for row in rng.sample(events, 150)
    ]
    events += [event(page="CloseAccount", userid=user) for user in ("2", "99", None)]
    events += [
        event(sessionid="lone", artist="Hermit"),
        event(sessionid="last", artist="Ann"),
    ]
    events += [event(sessionid="last", artist="Dead End")]
    new_songs = [_song(rng) for _ in range(40)] + songs[:10]
    lines = EDGE_CASE_LINES + [
        _to_log_line(_random_event(rng, new_songs)) for _ in range(120)
    ]
    song_files = EDGE_CASE_SONG_FILES | {
        f"song_data/A/{rng.choice('AE')}/{rng.choice('ABZ')}/{index}.json": _to_song_file(
            row
        )
        for index, row in enumerate(new_songs)
    }
    logs = [
        {"file_path": rng.choice(LOG_FILES), "line_no": 3 * index, "line": line}
        for index, line in enumerate(lines + lines[-5:])
    ]
    late_logs = [row for row in logs if row["file_path"] in LOG_FILES[:2]] + [
        {"file_path": path, "line_no": 3 * len(logs) + index, "line": line}
        for path in (LOG_FILES[0], "log_data/2025/04/recovered-events.json")
        for index, line in enumerate(lines[::2])
    ]
    return write_dataset(
        output_dir,
        staging_events=events,
        staging_songs=songs + songs[:20],
        log_lines=logs,
        late_log_lines=late_logs,
        song_files=[
            {"file_path": path, "body": body} for path, body in song_files.items()
        ],
    )


def _song(rng: random.Random) -> dict:
    row = song(
        song_id=f"SO{rng.randrange(110)}",
        title=rng.choice(TITLES),
        artist_id=f"AR{rng.randrange(40)}",
        artist_name=rng.choice(
            [*ARTISTS, *(f"Rare {n}" for n in rng.sample(range(60), 3))]
        ),
        artist_location=rng.choice([None, "Oslo", ""]),
        artist_latitude=rng.choice([None, -34, 5, 60]),
        artist_longitude=rng.choice([None, 0, 151]),
        duration=rng.choice(DURATIONS + DURATIONS[:6]),
        year=rng.choice([0, -5, 7, 999, 1999, 2000]),
    )
    return _inject_nulls(rng, row)


def _random_event(rng: random.Random, songs: list[dict]) -> dict:
    played_song = rng.choice(songs)
    ts = rng.choice(TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))
    row = event(
        artist=played_song["artist_name"] if rng.random() < 0.9 else "Unknown",
        song=played_song["title"] if rng.random() < 0.8 else rng.choice(TITLES),
        length=rng.choice(LENGTHS),
        page=rng.choice(PAGES),
        userid=rng.choice(USERS),
        lastname=rng.choice(["One", "One", "one"]),
        gender=rng.choice("FFM"),
        level=rng.choice(["free", "free", "paid", "Paid"]),
        location=rng.choice(["Oslo", "Rome", ""]),
        sessionid=rng.choice(["1", "1", "01", "11", ""]),
        iteminsession=rng.choice([*range(12), 65_535, 65_536, -(2**31), 2**31 - 1]),
        useragent=rng.choice([None, "app"]),
        ts=ts,
    )
    return {**_inject_nulls(rng, row), "log_date": _random_log_date(rng, ts)}


def _random_log_date(rng: random.Random, ts: datetime | None) -> date:
    return (ts or TIMESTAMPS[-1]).date() + timedelta(
        days=rng.choice([0, 0, 0, 1, 2, 3, 40, 70, -1])
    )


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _to_log_line(row: dict) -> str:
    millis = row["ts"] and (row["ts"] - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    record = {key: row[column] for column, key in EVENT_KEYS.items()}
    return json.dumps({**record, "ts": millis}, default=int)


def _to_song_file(row: dict) -> str:
    return json.dumps(
        {**row, "duration": row["duration"] and str(row["duration"])}, default=int
    )
