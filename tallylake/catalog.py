"""Discovery of the library's queries: public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in package and module order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"tallylake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_query(member)
                ):
                    queries[name] = member
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
