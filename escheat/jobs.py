"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from escheat.plans import (
    coverage,
    current,
    decisions,
    estates,
    learning,
    loading,
    maps,
    match_review,
    missed_matches,
    monthly,
    networks,
    publishing,
    quality,
    reports,
    statistics,
    steps,
    surnames,
    timeline,
    updates,
)
from escheat.sources import catalog
from escheat.streaming import notices, transfers

Job = Callable[..., DataFrame]

_MODULES = (
    reports,
    monthly,
    publishing,
    loading,
    updates,
    current,
    quality,
    coverage,
    match_review,
    missed_matches,
    decisions,
    surnames,
    learning,
    estates,
    networks,
    timeline,
    statistics,
    maps,
    notices,
    transfers,
    catalog,
    steps,
)


def _is_job(function: Callable) -> bool:
    """Return whether a function is public and its required parameters are exactly ``spark`` and ``data``."""
    parameters = signature(function).parameters.values()
    required_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required_names == ["spark", "data"] and not function.__name__.startswith("_")


JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
