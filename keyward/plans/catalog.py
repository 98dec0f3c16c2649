"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from keyward.plans import (
    access,
    browsing,
    files,
    governance,
    inventory,
    learning,
    loading,
    nightly,
    records,
    security,
    streams,
    usage,
)

_MODULES = (
    access,
    governance,
    browsing,
    inventory,
    files,
    loading,
    nightly,
    records,
    security,
    usage,
    streams,
    learning,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
