"""Operators that turn a table of documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as empty,
texts are not truncated, extra columns may have any name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
