"""Reference implementations of the queries in DuckDB SQL, over views named after a data folder's tables."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = _SQL_DIR / "shared_terms.sql"


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return each ``NAME.sql`` query in ``sql_dir``, keyed by name and prefixed with the shared definitions."""
    shared_sql = _SHARED_TERMS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(sql_dir.glob("*.sql"))
        if path != _SHARED_TERMS_PATH
    }
