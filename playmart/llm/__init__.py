"""Text operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds the operators to input folders. The functions that run inside Python
workers are shipped by value, so executors need the third-party packages but
no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
