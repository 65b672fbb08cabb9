"""ratewise: a product-rating recommender built on Spark SQL, MLlib and Structured Streaming.

The package turns raw catalog text, rating drops and application logs into typed
tables, ranks products, fits and tunes matrix-factorisation models, builds
top-N and similar-product lists, and keeps per-user recommendation lists fresh
as rating events stream in.  Every operator is a plain DataFrame function, so
batch jobs and streaming micro-batches share one implementation.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship ratewise's own functions by value with the tasks that use them, so
    # executors need only PySpark, NumPy and pandas installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
