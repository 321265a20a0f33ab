"""Reference SQL by job name, for DuckDB over the input tables registered as views
under their names."""

from __future__ import annotations

from postrade.plans import books_sql, reference_sql


def all_sql() -> dict[str, str]:
    return {
        name.lower(): value
        for module in (reference_sql, books_sql)
        for name, value in vars(module).items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }


def sql(name: str) -> str:
    return all_sql()[name]
