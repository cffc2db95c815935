"""Registry of queries by name, with equivalent DuckDB SQL for most of them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from starphrase.plans import (
    apps,
    audits,
    complaints,
    end_to_end,
    estimates,
    ingest,
    maintenance,
    models,
    phrases,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (ingest, reports, end_to_end, maintenance, streams)
ANALYSIS_MODULES = (audits, phrases, apps, complaints, estimates, models, steps)

QUERIES: dict[str, Query] = {
    name: function
    for module in JOB_MODULES + ANALYSIS_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def equivalent_sql(query_name: str) -> str | None:
    """Return self-contained SQL that reproduces a query's result from views named after the tables.

    The SQL is written independently of the Spark code to serve as a test oracle. Returns ``None`` for
    queries without one, such as approximate queries and fitted models.
    """
    sql_dir = resources.files(__package__) / "sql"
    sql_file = sql_dir / f"{query_name}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (sql_dir / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
