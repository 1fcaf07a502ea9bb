"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` package provides plain SQL equivalents for the tests.
"""

import inspect
from collections.abc import Callable

from stocklens.queries import (
    alerts,
    dashboard,
    forecasts,
    inventory,
    kpis,
    loading,
    marts,
    quality,
    streams,
)


def all_queries() -> dict[str, Callable]:
    """Return all public query functions, keyed by name."""
    modules = (
        marts,
        kpis,
        alerts,
        dashboard,
        quality,
        loading,
        inventory,
        forecasts,
        streams,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
