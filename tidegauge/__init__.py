"""Market time-series analytics on PySpark: feed ingestion, technical indicators and sentiment."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with each task.
# Executors then need only NumPy, pandas and Arrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
