"""Reference DuckDB SQL for the queries with exact results, used to test the Spark plans.

The statements favour clarity over performance: they build full time grids and use one window per
series. They expect each input table as a view of the same name, and return timezone-naive UTC
timestamps. In a SQL file, ``$name`` expands to the statement in ``name.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Sketches and ML models are inexact, so have none."""
    return name in _SQL_FILES


def read_sql(name: str) -> str:
    """Return a query's SQL with all subquery placeholders expanded recursively."""
    template = Template(_SQL_FILES[name].read_text("utf-8"))
    subqueries = {
        identifier: f"(\n{read_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
