"""Ingest, curate and analyse delivery data on Spark: orders, inventory, status events and pings."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
