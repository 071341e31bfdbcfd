"""Operators for language-model training data: scoring, counting, deduplication, mixing,
tokenisation and web-archive derivatives. Each module holds one operator; ``jobs`` applies
them to the tables of a folder."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
