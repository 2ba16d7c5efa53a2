"""DuckDB reference queries that define each job's expected output independently of the Spark code.

The queries are stored in each package's ``sql`` folder and read the input tables by name. A query
declares its dependencies in a line such as ``-- uses: exams/typed_exams``.
"""

import re
from importlib import resources


def _read_sql(name: str) -> str:
    package, query_name = name.split("/")
    return (
        resources.files("starsieve") / package / "sql" / f"{query_name}.sql"
    ).read_text("utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    direct_deps = " ".join(re.findall(r"(?m)^-- uses: (.+)$", query)).split()
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def inline_dependencies(query: str) -> str:
    """Return the query with all its dependencies inlined as CTEs."""
    ctes = [
        f"{name.split('/')[1]} AS (\n{_read_sql(name)})"
        for name in _resolve_dependencies(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def expected_sql(name: str) -> str:
    """Load the reference query ``<package>/<name>`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
