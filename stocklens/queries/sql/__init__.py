"""DuckDB SQL reference implementations that independently validate the exact Spark queries.

The statements favour readability over performance. Reusable CTEs are defined in ``shared/`` and
prepended to the statements that reference them.
"""

import re
from functools import cache
from importlib.resources import files


def _read_sql_files(directory) -> dict[str, str]:
    sql_files = sorted(
        (f for f in directory.iterdir() if f.name.endswith(".sql")),
        key=lambda f: f.name,
    )
    return {
        f.name.removesuffix(".sql"): f.read_text("utf-8").strip() for f in sql_files
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> dict[str, str]:
    """Return the shared CTEs that ``sql`` transitively depends on, in dependency order."""
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            ctes |= _resolve_cte_dependencies(shared_ctes[name], shared_ctes) | {
                name: shared_ctes[name]
            }
    return ctes


@cache
def _load_shared_ctes() -> dict[str, str]:
    return _read_sql_files(files(__name__) / "shared")


def with_shared_ctes(sql: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs it depends on."""
    ctes = _resolve_cte_dependencies(sql, _load_shared_ctes())
    if not ctes:
        return sql
    main_query = (
        f",{sql.removeprefix('WITH')}" if sql.startswith("WITH") else f"\n{sql}"
    )
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
        + main_query
    )


def load_statements() -> dict[str, str]:
    """Map each query name to a self-contained statement over views named after the input tables."""
    return {
        name: with_shared_ctes(sql)
        for name, sql in _read_sql_files(files(__name__)).items()
    }
