"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barsmith.plans import (
    bars,
    coverage,
    csv_files,
    evaluation,
    features,
    indicators,
    ingest,
    market,
    models,
    staging,
    streams,
)

LOADING_MODULES = (ingest, csv_files, staging, coverage, bars, streams)
ANALYTICS_MODULES = (features, indicators, market, models, evaluation)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (*LOADING_MODULES, *ANALYTICS_MODULES)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in named_queries().items()
    )
