"""Registry of plans and the reference SQL that computes their results independently."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillworks.plans import (
    audits,
    changes,
    cleaning,
    customers,
    enrichment,
    estimates,
    ingest,
    predictions,
    products,
    returns,
    revenue,
    streams,
)

TOPICS = (
    ingest,
    cleaning,
    audits,
    enrichment,
    customers,
    revenue,
    returns,
    products,
    changes,
    streams,
    estimates,
    predictions,
)
_SQL_FOLDER = files("tillworks.plans") / "sql"


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules, keyed by name and ordered by topic."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the plan has reference SQL. Estimates and ML models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Return the plan's reference DuckDB query, which reads views named after the raw tables."""
    return with_shared_views((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the common table expressions in ``shared_views.sql`` to a query."""
    shared_ctes = (_SQL_FOLDER / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
