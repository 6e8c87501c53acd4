"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Operators that evaluate individual texts add one
struct column, named by their ``out`` argument, and leave all other columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
