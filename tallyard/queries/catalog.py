"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard.queries import (
    costing,
    day_end,
    fulfilment,
    ledger,
    models,
    reports,
    settlement,
    settlement_steps,
    streams,
)

_QUERY_MODULES = (
    costing,
    settlement_steps,
    fulfilment,
    ledger,
    settlement,
    day_end,
    reports,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
