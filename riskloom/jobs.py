"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom import plans, streaming

JobFunction = Callable[..., DataFrame]


@dataclass(frozen=True)
class Job:
    """A function taking a SparkSession and a data directory, with an optional failure predicate on its result rows."""

    run: JobFunction
    fails_when: str | None


_JOBS: dict[str, Job] = {}


def job(fails_when: str | None = None) -> Callable[[JobFunction], JobFunction]:
    """Register a function as a CLI job. Direct Python calls report a failed quality gate only in the result."""

    def register(func: JobFunction) -> JobFunction:
        _JOBS[func.__name__] = Job(func, fails_when)
        return func

    return register


def all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(_JOBS)
