"""Reference SQL definitions of the queries, written for DuckDB.

Each ``sql/<name>.sql`` file next to a package's ``queries.py`` defines the expected result for the
default options, favouring clarity over scalability. The tests compare the Spark output against
them. A file can reference another definition as a table with ``$name``, and can override that
definition's input by declaring a common table expression that shadows an input table.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


@cache
def sql_definition(name: str) -> str:
    """Return the SQL for the definition ``name`` with all references expanded."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with that definition as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{sql_definition(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
