"""Veleta: weather observation ingestion, storage and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few helpers used in tasks are serialized with the job and executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
