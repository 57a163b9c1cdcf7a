"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so executors need
# Python and its libraries, but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
