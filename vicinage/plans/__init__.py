"""End-to-end pipelines over a folder of input tables, each a function ``(spark, data_dir) -> DataFrame``.

A plan that writes output also takes a ``target`` location, which defaults to a new path in the shared folder.
Each module's companion ``<module>_sql`` defines the expected results as brute-force DuckDB SQL, for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache


@cache
def all_plans() -> dict[str, Callable]:
    """Return all plans in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
