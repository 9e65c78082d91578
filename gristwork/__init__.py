"""Spark jobs for grade reports, wide-column tables, document matching, classification, clustering and annotation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few NumPy functions with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
