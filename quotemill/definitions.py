"""Reference SQL definitions of the named jobs, in the DuckDB dialect.

Each definition is stored next to its job's module as `<job>.sql`. Definitions favour clarity over
performance, and the tests compare job output against them. A definition can depend on others,
including the shared ones in `operators`, by listing them in a `-- uses: a, b` directive.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(job: Callable) -> str | None:
    """Load the job's SQL as a self-contained query on the snapshot tables, or None if absent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_dependencies(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_dependencies(sql: str) -> str:
    """Return `sql` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql`, keyed by name in topological order."""
    dependencies = {}
    for name in (
        ", ".join(_USES_DIRECTIVE_PATTERN.findall(sql)).replace(",", " ").split()
    ):
        (path,) = Path(__file__).parent.rglob(f"{name}.sql")
        query = path.read_text(encoding="utf-8")
        dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies
