"""Registry of queries by name, used by the CLI.

A query is any public function in the job packages whose first parameters are ``spark`` and ``data_dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from cabledger import models, plans, reports, streaming


def _find_queries() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in plans, streaming, reports, models:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(func).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    yield name, func


QUERIES = dict(_find_queries())
