"""Operators that turn a text corpus into training data for language models."""

from pyspark import cloudpickle

import starmart

# Some operators run NumPy code inside tasks. Pickle it by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(starmart)
