"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickgrove.queries import (
    accuracy,
    audit,
    features,
    forecast_log,
    ingest,
    quality,
    reports,
    scoring,
    streams,
    training,
)

TOPIC_MODULES = (
    ingest,
    features,
    quality,
    training,
    scoring,
    forecast_log,
    audit,
    accuracy,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
