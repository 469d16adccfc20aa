"""Reference date and thresholds used to generate the reports."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import wraps
from inspect import signature


def today() -> date:
    """Return the current date. This is the library's only access to the system clock."""
    return date.today()


@dataclass(frozen=True)
class Rules:
    """Business parameters of a run.

    Attributes:
        as_of: reference date for computing ages and time since death.
        recent_years: years since death below which the estate is probably still being settled.
        old_years: years since death above which the municipality should review the case.
        very_old_years: the legal threshold after which unclaimed property is ownerless.
        min_age, max_age: inclusive age bounds outside which a birth date is considered invalid.
        dwelling_types: the ``dteloc`` codes that count as a dwelling (house, flat).
    """

    as_of: date = field(default_factory=lambda: today())
    recent_years: int = 3
    old_years: int = 10
    very_old_years: int = 30
    min_age: int = 2
    max_age: int = 199
    dwelling_types: tuple[str, ...] = ("1", "2")


# Sentinel default, replaced at call time with rules for the current date.
TODAY = Rules()
# Rules pinned to the snapshot date of the sample tables.
SNAPSHOT = Rules(as_of=date(2025, 6, 15))


def dated[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job so that ``rules`` defaults to the current date, resolved once per call.

    ``job.on_snapshot`` is the same job with ``SNAPSHOT`` as its default, for reproducible results.
    """

    def with_default_rules(
        rules_factory: Callable[[], Rules],
    ) -> Callable[Arguments, Result]:
        @wraps(job)
        def wrapper(*args, **kwargs):
            bound_args = signature(job).bind(*args, **kwargs)
            if bound_args.arguments.get("rules", TODAY) is TODAY:
                bound_args.arguments["rules"] = rules_factory()
            return job(*bound_args.args, **bound_args.kwargs)

        return wrapper

    decorated_job = with_default_rules(Rules)
    decorated_job.on_snapshot = with_default_rules(lambda: SNAPSHOT)
    decorated_job.on_snapshot.__qualname__ += ".on_snapshot"
    return decorated_job
