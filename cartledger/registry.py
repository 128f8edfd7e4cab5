"""Job registry, built from the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "sources",
    "quality",
    "cleaning",
    "model",
    "kpis",
    "dashboard",
    "analytics",
    "learning",
    "plans",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and source path and returns a DataFrame."""
    modules = [
        import_module(f"cartledger.{package}.queries") for package in JOB_PACKAGES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
