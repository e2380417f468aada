"""Independent DuckDB reference queries for validating entry point results.

Each query lives in the ``sql`` directory next to its entry point and reads source tables by name.
The queries favor obvious correctness over speed, and the tests compare Spark's results with them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of entry points that have a reference query."""
    return sorted(_files())


def load_sql_statement(name: str) -> str:
    """Load an entry point's reference query, prefixed with the shared SQL definitions."""
    shared_sql = (_PACKAGE_DIR / "current_rows.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{_files()[name].read_text(encoding='utf-8')})"
