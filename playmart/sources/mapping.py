"""Mappings from table columns to source JSON keys."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from playmart.schemas import EVENT_FIELDS, SONG_FIELDS
from playmart.storage.files import Folder

# Column name to top-level JSON key, in column order. JSON keys are case-sensitive.
KeyMapping = Mapping[str, str]

# Log keys that use camelCase. All other keys match their column names.
_CAMEL_CASE_KEYS = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)

EVENT_KEYS: KeyMapping = {
    **{column: column for column in EVENT_FIELDS},
    **{key.lower(): key for key in _CAMEL_CASE_KEYS},
}
SONG_KEYS: KeyMapping = {column: column for column in SONG_FIELDS}

_TOP_LEVEL_PATH = re.compile(r"""\$(?:\['([^']+)'\]|\["([^"]+)"\]|\.(\w+))""")


def read_mapping(
    spark: SparkSession, path: str, columns: Collection[str]
) -> KeyMapping:
    """Read a JSONPaths file, ``{"jsonpaths": [...]}``, and map it to ``columns`` by position.

    Each path must reference one top-level key, as ``$['key']``, ``$["key"]`` or ``$.key``.
    """
    folder, file_name = posixpath.split(str(path))
    document = json.loads(Folder(spark, folder or ".").read_text(file_name))
    json_paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(json_paths, list):
        raise ValueError(f'{path} has no "jsonpaths" list')
    if len(json_paths) != len(columns):
        raise ValueError(
            f"{path} has {len(json_paths)} paths for {len(columns)} columns"
        )
    return {
        column: _parse_json_path_key(json_path)
        for column, json_path in zip(columns, json_paths)
    }


def _parse_json_path_key(json_path: object) -> str:
    match = _TOP_LEVEL_PATH.fullmatch(str(json_path))
    if not match:
        raise ValueError(f"{json_path!r} does not name a top-level key")
    return match[match.lastindex]
