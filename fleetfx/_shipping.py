"""Send the library's Python task code to executors by value.

Modules that define pandas UDFs or ``applyInPandas`` functions register
themselves here, so their functions are pickled with their code instead of
by module name; executors then run them without the library installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
