"""Catalog of named queries, which take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wagelens.plans.export import queries as export
from wagelens.plans.features import queries as features
from wagelens.plans.ingest import queries as ingest
from wagelens.plans.market import queries as market
from wagelens.plans.models import queries as models
from wagelens.plans.prepare import queries as prepare
from wagelens.plans.profile import queries as profile
from wagelens.plans.salaries import queries as salaries
from wagelens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    profile,
    prepare,
    salaries,
    market,
    export,
    features,
    models,
    streaming,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
