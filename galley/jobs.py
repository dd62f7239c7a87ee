"""Job discovery. A job is a function `run_<name>(spark, data_dir)` that returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from galley import learning, plans, reports, streaming

_JOB_PREFIX = "run_"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by job name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, reports, streaming, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name.removeprefix(_JOB_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX)
    }
