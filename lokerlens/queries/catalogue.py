"""Query registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lokerlens.queries import (
    collection,
    live,
    market,
    modelling,
    pay,
    preparation,
    reporting,
    skills,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            preparation,
            reporting,
            skills,
            pay,
            market,
            live,
            modelling,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
