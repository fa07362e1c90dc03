"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tillstream import plans, streaming
from tillstream.streaming.feed import RunningJob


def _iter_public_functions() -> Iterator[tuple[str, Callable, list[str]]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    yield name, function, list(inspect.signature(function).parameters)


def finite_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs: public functions that take `spark` followed by `data_dir` or `target`."""
    signature_prefixes = (["spark", "data_dir"], ["spark", "target"])
    return {
        name: job
        for name, job, parameters in _iter_public_functions()
        if parameters[:2] in signature_prefixes
    }


def continuous_jobs() -> dict[str, Callable[..., RunningJob]]:
    """Return the streaming jobs that consume a topic: functions of the form `start_NAME(feed, ...)`."""
    return {
        name.removeprefix("start_"): job
        for name, job, parameters in _iter_public_functions()
        if name.startswith("start_") and parameters[0] == "feed"
    }
