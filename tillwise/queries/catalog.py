"""Lookup of built-in queries by name."""

from tillwise.queries import (
    churn,
    cleaning,
    cohorts,
    incremental,
    jobs,
    revenue,
    rfm,
    segments,
    streaming,
)
from tillwise.queries.common import Query

_MODULES = (
    jobs,
    cleaning,
    revenue,
    rfm,
    cohorts,
    segments,
    churn,
    incremental,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return all functions decorated with `@query`, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if getattr(member, "is_query", False)
    }
