"""Registry of batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from dealdesk import plans
from dealdesk.streaming import jobs as streaming_jobs


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the batch and streaming job modules, keyed by name."""
    batch = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "dealdesk.plans.")
    ]
    return {
        name: member
        for module in (*batch, streaming_jobs)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
