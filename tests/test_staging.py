"""Tests for staging JSON files from disk. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pytest

from playmart.operators.rows import union_all
from playmart.plans import staging
from playmart.plans.load_queries import load_song_folders_resume
from playmart.quality.losses import count_quarantine_causes
from playmart.quality.queries import load_error_report
from playmart.schemas import EVENT_FIELDS, STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playmart.session import create_local_df
from playmart.sources import archive, landing
from playmart.sources.dataset import Dataset
from playmart.sources.mapping import EVENT_KEYS, read_mapping
from playmart.sources.records import with_fields
from playmart.storage.table import Table
from tests.support import (
    to_sorted_rows,
    get_shared_data_dir,
    write_dataset,
    write_files,
)

LOG_FILE_PATH = "2025/03/2025-03-21-events.json"


def make_song_json(song_id):
    return json.dumps({"song_id": song_id}, indent=2)


def song_ids(warehouse):
    return [
        song_id
        for (song_id,) in to_sorted_rows(warehouse[STAGING_SONGS].read(), "song_id")
    ]


def test_numbers_in_string_columns_keep_original_format(warehouse, tmp_path):
    literals = ["1540919166796.0", "1.50", "-0", "1E+2", "1e400", "9" * 30]
    lines = [
        f'{{"song": "a\\": 1.50", "registration" : {number}}}' for number in literals
    ]
    staging.load_logs(
        warehouse, write_files(tmp_path / "logs", {LOG_FILE_PATH: "\r\n".join(lines)})
    )
    stored = to_sorted_rows(
        warehouse[STAGING_EVENTS].read(), "registration", "song", "log_date"
    )
    assert stored == [
        (number, 'a": 1.50', date(2025, 3, 21)) for number in sorted(literals)
    ]


def test_bad_lines_are_quarantined_with_path_raw_text_and_reason(warehouse, tmp_path):
    bad_lines = {
        '[{"page": "Home"}]': ("malformed", None),
        '{"itemInSession": 01}': ("malformed", None),
        '{"length": NaN}': ("malformed", None),
        '{"page": "Ho': ("malformed", None),
        '{"ts": "soon", "length": "x"}': ("bad_value", "length"),
    }
    lines = ['{"page": "Home"}', "", *bad_lines, '{"page": "Home"}']
    result = staging.load_logs(
        warehouse, write_files(tmp_path / "logs", {LOG_FILE_PATH: "\n".join(lines)})
    )
    assert (result.rows, result.rejected) == (2, 5)
    quarantined = warehouse[STAGING_EVENTS].quarantine().collect()
    assert {row.raw: (row.reason, row.bad_key) for row in quarantined} == bad_lines
    assert all(row.file_path.endswith(LOG_FILE_PATH) for row in quarantined)
    causes = to_sorted_rows(count_quarantine_causes(warehouse), "cause", "row_count")
    assert causes == [("bad_value, length", 1), ("malformed", 4)]


def test_strict_load_fails_on_bad_record_and_leaves_no_data_files(warehouse, tmp_path):
    logs = write_files(
        tmp_path / "logs", {LOG_FILE_PATH: '{"page": "Home"}\n{"length": "x"}'}
    )
    songs = write_files(
        tmp_path / "songs", {"A/A/A/1.json": make_song_json("S"), "A/A/B/2.json": "{"}
    )
    with pytest.raises(staging.BadRecordsError, match="1 bad.*bad_value.*2025-03-21"):
        staging.load_logs(warehouse, logs, strict=True)
    with pytest.raises(staging.BadRecordsError, match="malformed.*A/A/B/2.json"):
        staging.load_songs(warehouse, songs, strict=True)
    assert not list(Path(warehouse.location).rglob("*.parquet"))


def test_load_with_id_is_idempotent_and_incremental(warehouse, tmp_path):
    def load(load_id, **files):
        contents = {
            f"A/A/A/a {name}+.json": make_song_json(song_id)
            for name, song_id in files.items()
        }
        staging.load_songs(
            warehouse, write_files(tmp_path / "songs", contents), load_id=load_id
        )
        return "".join(song_ids(warehouse))

    assert [load(None, one="a"), load(None), load("monday")] == ["a", "aa", "aa"]
    assert [load("monday", two="b"), load("tuesday")] == ["aa", "aab"]
    assert load("wednesday", one="changed") == "aabchanged"


def test_incremental_load_reads_only_new_log_files(warehouse, tmp_path):
    logs = write_files(tmp_path / "my logs", {LOG_FILE_PATH: '{"page": "a"}\n{"pa'})
    staging.load_logs(warehouse, logs, load_id="monday")
    assert staging.load_logs(warehouse, logs, load_id="tuesday").rows == 0
    write_files(
        tmp_path / "my logs", {"2025/03/recovered events.json": '{"page": "b"}'}
    )
    result = staging.load_logs(warehouse, logs, load_id="wednesday")
    assert (result.rows, result.rejected) == (1, 0)
    assert warehouse[STAGING_EVENTS].folders() == {
        "log_day=2025-03-21",
        "log_day=undated",
    }
    warehouse.reset(keep_staging=False)
    assert staging.load_logs(warehouse, logs, load_id="thursday").rows == 2


def test_incremental_load_adds_only_appended_lines(warehouse, tmp_path):
    appends = [['{"page": "a"}', "{"], ['{"page": "a"}'], ['{"page": "b"}'], []]
    lines, counts = [], []
    for i, new_lines in enumerate(appends):
        lines += new_lines
        logs = write_files(tmp_path / "my logs", {LOG_FILE_PATH: "\n".join(lines)})
        result = staging.load_logs(warehouse, logs, load_id=f"run {i}")
        counts.append((result.rows, result.rejected))
    assert counts == [(1, 1), (1, 0), (1, 0), (0, 0)]
    assert to_sorted_rows(warehouse[STAGING_EVENTS].read(), "page") == [
        ("a",),
        ("a",),
        ("b",),
    ]

    write_files(tmp_path / "my logs", {LOG_FILE_PATH: lines[0]})
    assert staging.load_logs(warehouse, logs, load_id="shortened").rows == 0
    loaded_files = staging.record_loaded_files(warehouse, STAGING_EVENTS)
    assert landing.read_log_lines(warehouse.spark, logs, loaded_files).isEmpty()


def test_late_batch_loads_new_files_and_skips_redelivered_file(spark, warehouse):
    first, late = (
        spark.read.parquet(f"{get_shared_data_dir('sf0.001')}/{name}.parquet")
        for name in ("log_lines", "late_log_lines")
    )
    folder = archive.restore_logs(first)
    staging.load_logs(warehouse, folder.uri, load_id="first")
    staging.load_logs(warehouse, archive.restore_logs(late, folder).uri, load_id="late")
    distinct_lines = first.union(late).distinct().filter(r"line RLIKE '\\S'")
    assert (
        distinct_lines.count() < first.union(late).filter(r"line RLIKE '\\S'").count()
    )
    staged = warehouse[STAGING_EVENTS].read_with_quarantine()
    assert to_sorted_rows(staged, "file_path") == to_sorted_rows(
        distinct_lines, "file_path"
    )


def test_distributed_listing_covers_all_catalog_folders(spark, warehouse, tmp_path):
    paths = ["top", "odd/place", "A/A/A/deep/er/x", *(f"A/{n}/B/x" for n in range(300))]
    files = {
        f"{path}.json": make_song_json(path) for path in [*paths, "_hidden/x", "A/.x"]
    }
    catalog = write_files(tmp_path / "songs", files)
    assert landing.read_song_files(spark, catalog).inputFiles() == []
    staging.load_songs(warehouse, catalog)
    assert song_ids(warehouse) == sorted(paths)
    with pytest.raises(FileNotFoundError):
        staging.load_songs(warehouse, tmp_path / "absent")


def test_error_report_matches_quarantine_across_chunks_and_with_byte_order_marks(
    spark, warehouse, tmp_path
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    second_chunk_start = archive.LINES_PER_CHUNK + 1
    lines = [
        (LOG_FILE_PATH, 1, bom + "{}"),
        (LOG_FILE_PATH, 2, bom + "{}"),
        (LOG_FILE_PATH, second_chunk_start, "{"),
        ("b", 1, bom + "["),
    ]
    data_dir = write_dataset(
        tmp_path,
        log_lines=[dict(zip(("file_path", "line_no", "line"), line)) for line in lines],
        song_files=[{"file_path": body, "body": bom + body} for body in ("{}", "{")],
    )
    data = Dataset(spark, data_dir)
    landing_folders = archive.restore_logs(data.log_lines), archive.restore_songs(
        data.song_files
    )
    staging.stage(warehouse, *(folder.uri for folder in landing_folders))
    quarantined = union_all(warehouse[spec].quarantine() for spec in STAGING_TABLES)
    reported = to_sorted_rows(load_error_report(spark, data_dir), "file_path", "raw")
    assert to_sorted_rows(quarantined, "file_path", "raw") == reported
    assert reported == [(LOG_FILE_PATH, "{"), ("b", "["), ("{", "{")]


def test_jsonpaths_file_maps_columns_by_position(spark, warehouse, tmp_path):
    paths = [f"$['{key}']" for key in EVENT_KEYS.values()]
    paths[:2] = ["$.band", '$["the state"]']
    files = {"map.json": json.dumps({"jsonpaths": paths})}
    files["logs/x.json"] = '{"the state": "Guest", "artist": "no", "band": "yes"}'
    write_files(tmp_path, files)
    keys = read_mapping(spark, tmp_path / "map.json", EVENT_FIELDS)
    staging.load_logs(warehouse, tmp_path / "logs", keys=keys)
    stored = to_sorted_rows(
        warehouse[STAGING_EVENTS].read(), "artist", "auth", "log_date"
    )
    assert stored == [("yes", "Guest", None)]


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ({"jsonpaths": ["$.a"]}, "1 paths for 2 columns"),
        ({"jsonpaths": ["$.a", "$.b.c"]}, "top-level key"),
        (["$.a", "$.b"], "no .jsonpaths. list"),
    ],
)
def test_invalid_mapping_is_rejected(spark, tmp_path, document, complaint):
    write_files(tmp_path, {"map.json": json.dumps(document)})
    with pytest.raises(ValueError, match=complaint):
        read_mapping(spark, tmp_path / "map.json", ["x", "y"])


def test_first_prefixes_handles_positive_zero_and_negative_limits():
    assert landing.first_prefixes(100)[-1] == "A/D/V"
    assert len(landing.first_prefixes(0)) == 17_576
    with pytest.raises(ValueError, match="negative"):
        landing.first_prefixes(-1)


@pytest.mark.parametrize(
    ("prefixes", "loaded"), [(1, 0), (99, 1), (100, 2), (677, 4), (0, 5)]
)
def test_only_selected_prefixes_are_loaded(warehouse, tmp_path, prefixes, loaded):
    folders = ["A/A/B", "A/D/V", "A/D/W", "B/A/A", "Z/Z/Z", "A/A/b", "A/A"]
    catalog = write_files(
        tmp_path / "my songs", {f"{f}/x.json": make_song_json(f) for f in folders}
    )
    staging.load_songs(warehouse, catalog, prefixes=prefixes)
    assert song_ids(warehouse) == folders[:loaded]


def test_unselected_prefixes_are_not_listed(spark, tmp_path):
    catalog = write_files(tmp_path, {"A/D/V/in.json": "{}", "A/D/W/out.json": "{}"})
    (tmp_path / "A/D/W/unlistable").symlink_to("unlistable")
    files = landing.list_files(spark, catalog, landing.first_prefixes(100)).collect()
    assert [Path(file.file_path).name for file in files] == ["in.json"]


def test_folder_load_resumes_after_crash_and_retries_failures_on_request(
    warehouse, tmp_path, monkeypatch
):
    files = {f"{p}/good.json": make_song_json(p) for p in ("A/A/A", "A/A/B", "C/A/A")}
    catalog = write_files(
        tmp_path / "songs", files | {"A/A/B/bad.json": "{", "C/A/A/no.json": ""}
    )
    original_publish = Table.publish

    def fail_after_first_publish(table, *args, **kwargs):
        if table.exists():
            raise OSError("cluster stopped")
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "publish", fail_after_first_publish)
        staging.load_song_folders(warehouse, catalog, files_per_commit=1)
    for _ in range(2):
        staging.load_song_folders(warehouse, catalog)
        assert to_sorted_rows(staging.song_folder_report(warehouse, catalog)) == [
            ("A/A/A", "loaded", 1, 1, 0, 1),
            ("A/A/B", "failed", 2, 2, 1, 0),
            ("C/A/A", "loaded", 2, 2, 0, 1),
        ]
    assert warehouse[STAGING_SONGS].quarantine().count() == 1

    write_files(tmp_path / "songs", {"A/A/B/bad.json": make_song_json("mended")})
    staging.load_song_folders(warehouse, catalog, retry_failed=True)
    assert song_ids(warehouse) == ["A/A/A", "A/A/B", "C/A/A", "mended"]


def test_empty_first_run_increments_run_number(spark, tmp_path):
    files = [{"file_path": "song_data/Z/A/A/x.json", "body": make_song_json("S")}]
    report = load_song_folders_resume(spark, write_dataset(tmp_path, song_files=files))
    assert to_sorted_rows(report) == [("Z/A/A", "loaded", 2, 1, 0, 1)]


def test_archived_log_is_restored_in_chunks_that_map_to_original_path(spark):
    paths = ["logs/long.json", "../outside.json", "/rooted//.hidden/_a+b c*~1.json"]
    lines = [
        (path, line_no, f"line {line_no}") for path in paths for line_no in range(1, 6)
    ]
    archived = create_local_df(
        spark, lines[::-1], "file_path string, line_no bigint, line string"
    )
    folder = archive.restore_logs(archived, lines_per_piece=2)

    assert folder.glob("logs/*") == [
        "logs/long.json",
        "logs/long.json~1",
        "logs/long.json~2",
    ]
    assert folder.read_text("logs/long.json~1") == "line 3\nline 4\n"
    round_trip = landing.read_log_lines(spark, folder.uri).select("file_path", "raw")
    assert to_sorted_rows(round_trip) == sorted((path, line) for path, _, line in lines)


def test_parsing_matches_strict_json_parser_on_fuzzed_records(spark):
    rng = random.Random(0)
    values = [
        "1.50",
        "-0",
        "2e1",
        '":1.0"',
        '"a\\":2.0"',
        '"\\\\"',
        '" :3.0"',
        '""',
        "null",
    ]

    def make_fuzzed_record():
        members = [
            f'"{key}"{rng.choice([":", " : "])}{rng.choice(values)}' for key in "abc"
        ]
        text = (
            "{" + ",".join([*members, f'"z":[{rng.choice(values)},{{"a":1.0}}]']) + "}"
        )
        pos = rng.randrange(len(text) - 12)
        return (
            text[:pos]
            + rng.choice(["", *'"\\:, 1.-e'])
            + text[pos + rng.randrange(2) :]
        )

    def parse_strict(text):
        try:
            return tuple(
                map(json.loads(text, parse_int=str, parse_float=str).get, "abc")
            )
        except ValueError:
            return None

    expected = {
        text: parse_strict(text) for text in (make_fuzzed_record() for _ in range(4000))
    }
    records = with_fields(
        create_local_df(spark, zip(expected), "raw string"), dict(zip("abc", "abc"))
    )
    actual = {
        row.raw: tuple(row.fields) if row.is_object else None
        for row in records.collect()
    }
    assert actual == expected
