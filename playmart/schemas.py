"""Table definitions for staging, the star schema and auxiliary warehouse tables."""

from __future__ import annotations

from playmart.storage.spec import TableSpec

# Source of each staged row, plus the rejection reason and raw text for quarantined records.
_SOURCE_LINEAGE = dict.fromkeys(
    ("file_path", "delivery", "reason", "bad_key", "raw"), "string"
)

# A table holds personal data if it has one of these columns.
ACCOUNT_COLUMNS = ("userid", "user_id")

EVENT_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstname": "string",
    "gender": "string",
    "iteminsession": "int",
    "lastname": "string",
    "length": "decimal(18,0)",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "string",
    "sessionid": "string",
    "song": "string",
    "status": "string",
    "ts": "timestamp_ntz",
    "useragent": "string",
    "userid": "string",
}

SONG_FIELDS = {
    "num_songs": "string",
    "artist_id": "string",
    "artist_latitude": "decimal(18,0)",
    "artist_longitude": "decimal(18,0)",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "smallint",
}

STAGING_EVENTS = TableSpec(
    "staging_events",
    {**EVENT_FIELDS, "log_date": "date"},
    lineage=_SOURCE_LINEAGE,
    reject_when="reason IS NOT NULL",
    folders={"log_day": "coalesce(string(log_date), 'undated')"},
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    SONG_FIELDS,
    lineage=_SOURCE_LINEAGE,
    reject_when="reason IS NOT NULL",
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "string",
        "location": "string",
        "user_agent": "string",
    },
    required=("start_time", "user_id", "level", "song_id", "artist_id", "session_id"),
    identity="songplay_id",
    lineage={"batch": "int"},
    distribution="user_id",
).by_month_of("start_time")

USERS = TableSpec(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id", "first_name", "last_name", "gender", "level"),
    order="user_id",
    distribution="user_id",
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "string",
        "duration": "double",
    },
    required=("song_id", "title", "artist_id", "year", "duration"),
    order="song_id",
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "string",
        "longitude": "double",
    },
    required=("artist_id", "name"),
    order="artist_id",
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
).by_month_of("start_time")

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)

# Listed in the order a load commits them.
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Tracks the source files already ingested into each staging table.
LOADED_FILES = {
    spec.name: TableSpec(f"{spec.name}_files", {"delivery": "string"})
    for spec in STAGING_TABLES
}

CLOSED_ACCOUNTS = TableSpec("closed_accounts", {"closed_id": "string"})

WIDE_PLAYS = TableSpec(
    "wide_plays",
    {
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "gender": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "artist_id": "string",
        "artist_name": "string",
        "session_id": "string",
        "year": "int",
        "month": "int",
    },
    folders={"year": "year", "month": "month"},
    order="start_time",
)

EXPORTS = (WIDE_PLAYS,)
