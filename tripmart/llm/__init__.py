"""Operators that turn a raw text corpus into training data for language models.

All operators take and return DataFrames. An operator that adds a column overwrites any input column of the same
name and leaves the other columns unchanged. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
