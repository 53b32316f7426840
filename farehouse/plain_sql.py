"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in each package's `sql` directory. They favour readability over
scalability, and the tests compare the Spark results against them. A line such as
`-- uses: staging_trips, dim_users` declares a statement's dependencies.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named statement over the received tables, including its dependencies."""
    return prepend_dependencies(_SQL_FILES[name].read_text())


def prepend_dependencies(query: str) -> str:
    """Prepend the transitive dependencies of `query` as CTEs."""
    cte_names = dict.fromkeys(_iter_dependencies(query))
    ctes = ",\n".join(
        f"{name} AS (\n{_SQL_FILES[name].read_text()})" for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if cte_names else query


def _iter_dependencies(query: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            yield from _iter_dependencies(_SQL_FILES[name].read_text())
            yield name
