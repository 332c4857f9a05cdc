"""Reference DuckDB SQL for the queries, run against views named after the input tables.

The statements in ``sql/`` favour clear correctness over performance. A statement can declare
dependencies on others with a line such as ``-- uses: silver_trips, dim_date``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all its dependencies."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} as (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(statement)
    )
    return f"with {ctes}\nselect * from (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.M)
    names = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in [*_resolve_dependencies(_read_sql_file(name)), name]
        )
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
