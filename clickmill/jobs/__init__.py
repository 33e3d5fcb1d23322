"""Runnable jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new subdirectory of the session's
shared directory. See :class:`clickmill.sources.workspace.Workspace` for the output layout.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_job_registry() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for module in pkgutil.iter_modules(__path__):
        importlib.import_module(f"{__name__}.{module.name}")
    return dict(sorted(_JOBS.items()))
