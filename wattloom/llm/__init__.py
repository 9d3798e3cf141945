"""Operators that turn raw text, web pages and conversations into language-model training data.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need only the third-party packages, not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
