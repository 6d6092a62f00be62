"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadscope.plans import (
    discussion,
    dumps,
    estimates,
    flagged,
    imports,
    learning,
    links,
    scraping,
    search,
    streams,
    topics,
    upkeep,
)

_MODULES = (
    imports,
    dumps,
    scraping,
    upkeep,
    search,
    topics,
    links,
    flagged,
    discussion,
    estimates,
    learning,
    streams,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
