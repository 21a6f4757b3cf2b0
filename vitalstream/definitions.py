"""Reference implementations of the jobs in DuckDB SQL.

Most jobs have a ``.sql`` file of the same name next to their code. It defines the expected result
as simply as possible, ignoring scalability. Tests compare the job against it; jobs never run it.
A file may select from the input tables and from any other SQL file by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates, samples and trained models don't."""
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a single DuckDB query for ``name``. The input tables must be registered as views."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{_text(dependency)})"
        for dependency in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name`` itself."""
    sources = (
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _text(name))
        if table in _SQL_FILES
    )
    return [
        *dict.fromkeys(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source)
        ),
        name,
    ]


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
