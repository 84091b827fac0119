"""Operators that prepare text for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks bring this package's functions along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
