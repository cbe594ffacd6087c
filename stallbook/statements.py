"""Reference implementations of the queries in DuckDB SQL, used to cross-check results in tests.

Each statement is stored in the ``sql`` folder next to the corresponding code. A ``$name``
placeholder expands to the statement in ``name.sql``, as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def expand_references(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the named statement in parentheses."""
    template = Template(sql)
    subqueries = {
        name: f"({load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def load_statement(name: str) -> str:
    """Load and expand the statement ``name``, which expects views named after the tables."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))
