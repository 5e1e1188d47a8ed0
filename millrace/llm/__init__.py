"""Operators that turn a corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Extra columns may have any
names: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
