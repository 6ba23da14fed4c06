"""quarry: data-mining and model-data jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   readers and writers with declared schemas;
* ``functions`` column expressions (hashing, geodesy, tokenizing, arrays);
* ``operators`` reusable DataFrame-to-DataFrame building blocks;
* ``plans``     end-to-end jobs that read a folder of tables and return results;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None

if _cloudpickle is not None:
    # ship this package's functions to Python workers by value, so executors only
    # need pyspark, numpy and pandas installed, not this library
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
