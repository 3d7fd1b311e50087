"""Ship Python task code with the task instead of requiring the package on every worker."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
