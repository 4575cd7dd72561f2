"""Reference SQL statements that define the expected result of each query.

Each statement is written in DuckDB's dialect and stored in the ``sql`` directory of its query's
package; the tests compare their results. A ``${name}`` placeholder expands to the named statement
as a parenthesized subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def statement(name: str) -> str:
    """Return the named statement's SQL with placeholders expanded recursively."""
    sql = statement_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])}\n)", sql)
