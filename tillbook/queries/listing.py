"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillbook.dates import as_date
from tillbook.queries import (
    changes,
    curated,
    customers,
    dashboard,
    history,
    locations,
    offers,
    predictions,
    quality,
    runs,
    upkeep,
)

_MODULES = (
    runs,
    upkeep,
    curated,
    dashboard,
    changes,
    history,
    quality,
    customers,
    locations,
    offers,
    predictions,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_default_settings(name: str) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def parse_settings(name: str, raw_settings: Mapping[str, str]) -> dict[str, object]:
    """Parse a query's settings from strings, converting each to the type of its default."""
    defaults = get_default_settings(name)
    parsers = {date: as_date, int: int, float: float}
    if unknown := sorted(raw_settings.keys() - defaults.keys()):
        raise ValueError(
            f"{name} has no setting {', '.join(unknown)}; it has: {', '.join(defaults) or 'none'}"
        )
    return {
        setting: parsers.get(type(defaults[setting]), str)(value)
        for setting, value in raw_settings.items()
    }


def describe_queries() -> str:
    """Build help text listing every query with its settings and docstring summary."""
    entries = []
    for name, query in QUERIES.items():
        settings = " ".join(
            f"{setting}={default}"
            for setting, default in get_default_settings(name).items()
        )
        entries.append(f"{name}  {settings}\n    {query.__doc__.splitlines()[0]}")
    return "\n".join(entries)
