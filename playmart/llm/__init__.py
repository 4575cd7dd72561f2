"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``, and for some operators ``lang`` or ``source``.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
