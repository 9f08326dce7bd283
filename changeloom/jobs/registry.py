"""Discovery of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from changeloom.jobs import (
    capture,
    changelogs,
    conversions,
    loads,
    sizing,
    wide_columns,
)

_JOB_MODULES = [changelogs, loads, capture, wide_columns, conversions, sizing]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public job functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
