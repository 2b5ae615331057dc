"""Operators that prepare web documents as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors together with their code, which therefore need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
