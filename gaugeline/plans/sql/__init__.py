"""DuckDB reference queries that define the plans' expected output over the recorded tables.

The queries share no code with the plans and favour simplicity over speed; the tests compare the
two. A first line ``-- uses: a, b`` lists the files in ``views`` that a query depends on.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_plan_sql(plan: str) -> str:
    """Return a plan's reference query, including the views it depends on."""
    return prepend_views((_SQL_DIR / f"{plan}.sql").read_text(encoding="utf-8"))


def prepend_views(query: str) -> str:
    """Prepend a query's direct and transitive view dependencies as CTEs."""
    views = _get_referenced_views(query)
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if views else query


def _get_referenced_views(query: str) -> dict[str, str]:
    views: dict[str, str] = {}
    if uses_match := re.match(r"\s*-- uses: (.*)", query):
        for name in uses_match[1].split(", "):
            view_sql = (_SQL_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")
            views |= _get_referenced_views(view_sql) | {name: view_sql}
    return views
