"""Job discovery. A job is any public function whose first parameters are `spark` and `data_dir`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from quotemill import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed and sorted by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(inspect.getmembers(import_module(module.name), _is_job))
    return dict(sorted(jobs_by_name.items()))


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
