"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazecast.queries import (
    accuracy,
    deliveries,
    features,
    readings,
    stations,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        deliveries,
        readings,
        stations,
        features,
        training,
        accuracy,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}
