"""Ship Python helpers to executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
