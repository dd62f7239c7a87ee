"""DuckDB reference queries that the tests compare the Spark jobs against.

They are stored in a `sql` folder next to the jobs and read the raw tables by name. A query declares its
dependencies in a line such as `-- uses: fact_orders, fact_reviews`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the query in `<name>.sql` with all its dependencies expanded."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(query: str) -> str:
    """Prepend the dependencies of `query` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            body = _read_sql_file(name)
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies


def _read_sql_file(name: str) -> str:
    [path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
