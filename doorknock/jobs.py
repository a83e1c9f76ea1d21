"""Job registry, used by the CLI and any other caller that runs jobs by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from doorknock.plans import (
    campaigns,
    delivery,
    directory,
    estimates,
    files,
    master_list,
    outbox,
    pages,
    predictions,
    selection,
    steps,
)
from doorknock.streaming import contacts as contact_streams
from doorknock.streaming import delivery as delivery_streams
from doorknock.streaming import pages as page_streams

_JOB_MODULES = (
    selection,
    campaigns,
    outbox,
    delivery,
    files,
    pages,
    directory,
    master_list,
    estimates,
    predictions,
    page_streams,
    contact_streams,
    delivery_streams,
    steps,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)
