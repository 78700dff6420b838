"""Discovery of the named queries and of the portable SQL equivalents that some of them have."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import (
    batch,
    evaluation,
    gazetteer,
    geocoding,
    geometry,
    layers,
    matching,
    names,
    parsing,
    spatial,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            gazetteer,
            layers,
            names,
            parsing,
            matching,
            geocoding,
            batch,
            evaluation,
            geometry,
            spatial,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the DuckDB statements over the input tables, each keyed by the name of the query whose rows it reproduces.

    A ``$name`` placeholder in a SQL file is replaced with the subquery of that name from the ``shared`` directory.
    """
    shared_subqueries = _read_sql_files("sql/shared")
    return {
        name: Template(statement).safe_substitute(shared_subqueries)
        for name, statement in _read_sql_files("sql").items()
    }


def _read_sql_files(folder: str) -> dict[str, str]:
    entries = (
        entry
        for entry in files("curbline.plans").joinpath(folder).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }
