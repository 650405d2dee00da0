"""Operators for preparing language-model training data.

Functions of this package that run inside tasks are sent to the executors by value, so
they work on executors where the package itself is not installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
