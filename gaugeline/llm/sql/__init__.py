"""DuckDB equivalents of the corpus plans, where they can be expressed in SQL."""

from importlib.resources import files


def read_statement(plan: str) -> str:
    return (files(__name__) / f"{plan}.sql").read_text(encoding="utf-8")
