"""Count windows, as-of joins, patterns and trading rules over keyed event sequences, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
