"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries compose the rest of the library using its default parameters. Any tables they publish are
written to a scratch folder that lasts for the lifetime of the application, unless
`spark.ledgersift.queryOutput` specifies a persistent location.

A `.sql` file next to a query is its reference implementation in plain DuckDB SQL, without the
scaling optimizations. The tests compare each query's result against its reference SQL.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of this package's subpackages."""
    subpackage_names = [
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for subpackage in map(import_module, subpackage_names)
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def with_ledger_views(sql: str) -> str:
    """Prepend the view definitions in `ledger_views.sql` to `sql`, producing a self-contained statement."""
    views = (files(__name__) / "ledger_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{sql})"


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL as a single statement over the input tables, or None if it has none."""
    sql_file = (
        files(import_module(query.__module__).__package__) / f"{query.__name__}.sql"
    )
    return (
        with_ledger_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
