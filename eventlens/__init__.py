"""eventlens: keyed event and sensor analytics on Spark tables and streams.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``eventlens.operators``),
column helpers (``eventlens.functions``), table readers and sinks (``eventlens.sources``),
ready-made jobs over the sensor and event tables (``eventlens.plans``) and their
Structured Streaming forms (``eventlens.streaming``).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes shipped to Python workers (mapInPandas, applyInPandas, state
# functions) are pickled by value, so executors run them without eventlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
