"""Every job by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quoteflow.plans import panel, quotes, reports, requests, streams, ticks


def _jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``module`` that turn a session and a tables folder into a DataFrame."""
    found = {}
    for name, fn in vars(module).items():
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name.removesuffix("_job")] = fn
    return found


JOBS = {name: fn for module in (quotes, panel, requests, reports, ticks, streams) for name, fn in _jobs(module).items()}
