"""Command-line entry point: ``python -m tabulon JOB name=value ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tabulon import plans, streaming
from tabulon.runtime import build_session

Job = Callable[..., DataFrame]


def find_jobs(modules: Iterable[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions that take ``spark`` first in ``modules`` (default: ``plans`` and ``streaming``)."""
    modules = modules or (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and name[0] != "_"
        and inspect.getfullargspec(job).args[:1] == ["spark"]
    }


def parse_arguments(job: Job, pairs: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs into keyword arguments, decoding valid JSON unless the job expects a string."""
    kwargs = {}
    for name, _, text in (pair.partition("=") for pair in pairs):
        try:
            kwargs[name] = (
                text
                if job.__annotations__.get(name, "").startswith("str")
                else json.loads(text)
            )
        except json.JSONDecodeError:
            kwargs[name] = text
    inspect.signature(job).bind(None, **kwargs)
    return kwargs


def main(argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = ()) -> None:
    jobs = find_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="tabulon", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "arguments",
        nargs="*",
        metavar="name=value",
        help="the job's arguments, such as data_dir=...",
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="store the result as a new Parquet table instead of showing it",
    )
    options = parser.parse_args(argv)
    if not options.job:
        for name, job in sorted(jobs.items()):
            param_names = ", ".join(list(inspect.signature(job).parameters)[1:])
            print(f"{name}({param_names})\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        kwargs = parse_arguments(jobs[options.job], options.arguments)
    except TypeError as error:
        parser.error(f"{options.job}: {error}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabulon").setLevel(logging.INFO)
    result = jobs[options.job](build_session(), **kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(50, truncate=60)


if __name__ == "__main__":
    main()
