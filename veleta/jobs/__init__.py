"""Built-in jobs that run on a directory of input tables.

Every public function in the ``JOB_MODULES`` modules takes a SparkSession and that directory, and
returns a DataFrame. Jobs that write tables also take a :class:`veleta.jobs.context.Run`.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "runs",
    "ingestion",
    "cleaning",
    "profiling",
    "storage",
    "reports",
    "lookups",
    "summaries",
    "daytime",
    "charts",
    "models",
    "monitoring",
    "streams",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in pipeline order."""
    return discover_jobs(
        *[importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    )
