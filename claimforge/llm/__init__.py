"""Prepare text for language model training: filter, deduplicate, label, mix and tokenize.

Nothing else in the library depends on this package. Its operators read the columns listed in
their docstrings and ignore all other columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
