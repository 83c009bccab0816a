"""Discovery of the available plans."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PLAN_FAMILIES = ("variants", "reads", "population", "streams")


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    plans = {}
    for family in PLAN_FAMILIES:
        package = importlib.import_module(f"{__package__}.{family}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            plans.update(
                (name, function)
                for name, function in functions
                if function.__module__ == module_info.name and not name.startswith("_")
            )
    return plans
