"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The tests compare each job with the SQL file of the same name. A ``-- uses: a, b`` line in a file
includes ``shared/a.sql`` and ``shared/b.sql`` as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return one self-contained statement per ``.sql`` file in ``sql_dir``, keyed by file stem."""
    return {
        path.stem: _build_statement(path.read_text("utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _build_statement(query: str) -> str:
    ctes = [f"{name} AS (\n{body})" for name, body in _resolve_ctes(query).items()]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a query uses, in dependency order."""
    ctes = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            ctes |= {**_resolve_ctes(body), name: body}
    return ctes
