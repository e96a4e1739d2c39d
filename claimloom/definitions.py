"""Reference SQL definitions of the job outputs.

Next to each job's code, `sql/NAME.sql` defines its expected result in DuckDB SQL, written for
clarity rather than scale. The files document the business rules, and the tests compare job outputs
against them. A file may reference input tables and the dependencies on its "-- Uses:" lines.
"""

from collections.abc import Mapping
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- Uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_files())


def read_statement(name: str) -> str:
    """Read a definition's raw SQL, which may reference other definitions by name."""
    return _files()[name].read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies: dict[str, None] = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for name in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
                dependencies |= dict.fromkeys(
                    [*resolve_dependencies(read_statement(name)), name]
                )
    return list(dependencies)


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it reads only input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_statement(name)})"
        for name in resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def load_definition(name: str) -> str:
    """Load a SQL definition with its dependencies inlined."""
    return inline_dependencies(read_statement(name))


def apply_input_filters(sql: str, filters: Mapping[str, str]) -> str:
    """Wrap a self-contained statement in CTEs that filter input tables by the given predicates."""
    ctes = (
        f"{name} AS (FROM {name} WHERE {predicate})"
        for name, predicate in filters.items()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({sql})"
