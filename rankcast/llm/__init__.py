"""Operators that turn a corpus of documents into training data for language models.

Each document has an integer id and a text. Operators that return documents preserve every input
column, including nulls, but overwrite any column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
