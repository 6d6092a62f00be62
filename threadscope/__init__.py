"""Spark jobs for studying how web articles spread through a discussion forum."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
