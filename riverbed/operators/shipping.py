"""Make riverbed's Python code available to Python workers.

Functions passed to ``mapInPandas`` are pickled by reference to their module,
which fails on workers where the package is not installed. Registering the
package with Spark's cloudpickle ships its code by value inside each task, so
the operators work whether or not executors have riverbed on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_by_value() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["riverbed"])
        _registered = True
