"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; some operators also need
``lang`` and ``source``. All columns are nullable and duplicate rows are allowed. Other columns pass
through unchanged, unless an operator adds a column of the same name, which overwrites them.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
