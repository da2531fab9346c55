"""DuckDB SQL that states what the queries return, as a check that shares no code with them.

``sql/<query>.sql`` reads the tables under their own names. It may include a statement of
``sql/shared``, or another query's, as ``{{name}}``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tonewire.plans") / "sql"


def list_queries_with_sql() -> list[str]:
    """The queries whose result SQL can state: those without chance, estimates or a fitted model."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_expected_sql(name: str) -> str:
    """The statement ``name`` with all that it includes."""
    shared = _SQL_DIR / "shared" / f"{name}.sql"
    text = (shared if shared.is_file() else _SQL_DIR / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_expected_sql(match[1])}", text
    )
