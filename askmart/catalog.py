"""Discovery of named jobs and their SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from askmart.jobs import (
    build,
    incremental,
    ingest,
    learning,
    network,
    quality,
    refresh,
    reports,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    refresh,
    ingest,
    build,
    incremental,
    quality,
    reports,
    network,
    learning,
    streams,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs: the public functions it defines, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def get_sql_definitions() -> dict[str, str]:
    """Map job names to their equivalent DuckDB queries over the landed tables."""
    files = sorted(
        (resources.files("askmart.jobs") / "sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
