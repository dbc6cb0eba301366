"""Reference SQL queries for validating job output against a second engine (DuckDB).

Each query lives in a ``sql`` directory next to its job. A query may depend on other queries,
which it declares in a ``-- uses:`` line.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

DEFINITION_NAMES = frozenset(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return the named query with its dependencies as CTEs. Expects views named after the feeds."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in query.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, query)
