"""Discover the library's queries and load their reference SQL definitions.

The SQL lives in a `sql` directory next to the code, and tests validate the Spark results against
it. It targets DuckDB, reads views named after the tables, and favours clarity over performance.
DuckDB divides decimals in floating point, so ratios appear as `(1000 * n // d * 0.001)::DECIMAL`:
integer division truncates to three decimal places, and the cast then rounds the result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("reports", "jobs", "models", "streaming")
_ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first two parameters are `spark` and `source`, by name."""
    modules = [
        import_module(f"{__package__}.{package}.{module.name}")
        for package in QUERY_PACKAGES
        for module in iter_modules([str(_ROOT / package)])
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference SQL definitions, keyed by query name."""
    files = sorted(
        file for name in QUERY_PACKAGES for file in _ROOT.glob(f"{name}/sql/*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
